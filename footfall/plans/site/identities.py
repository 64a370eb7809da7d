"""Visitor identity resolution across login names and IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join
from footfall.session import materialize
from footfall.sources.feeds import ACCESS_EVENTS

# Log placeholders for a missing login name or IP address.
_MISSING_VALUE_MARKERS = ("", "-")


def resolve_identities(
    requests: DataFrame, max_names_per_address: int = 20
) -> DataFrame:
    """Return each login name's ``identity_id`` and that identity's name and IP counts.

    Names that share an IP are linked transitively, and the smallest name becomes the identity ID.
    IPs with more than ``max_names_per_address`` names are treated as gateways and create no links.
    """
    is_valid = ~F.col("ip").isin(*_MISSING_VALUE_MARKERS) & ~F.col("user_id").isin(
        *_MISSING_VALUE_MARKERS
    )
    logins = materialize(requests.filter(is_valid).select("ip", "user_id").distinct())
    ip_owners = (
        logins.groupBy("ip")
        .agg(F.min("user_id").alias("owner"), F.count("*").alias("names"))
        .filter(F.col("names") <= max_names_per_address)
    )
    # Link each IP's names to one representative (``owner``) to avoid generating all pairwise edges.
    user_owners = materialize(
        lookup_join(logins, ip_owners, ["ip"], "left").select("user_id", "owner")
    )
    edges = user_owners.filter(F.col("user_id") != F.col("owner")).toDF(
        "source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = materialize(
        user_owners.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("owner")).alias("addresses"))
        .join(components, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    identities = users.groupBy("component").agg(
        F.min("user_id").alias("identity_id"),
        F.count("*").alias("n_names"),
        F.sum("addresses").alias("n_ips"),
    )
    return lookup_join(users, identities, ["component"]).drop("addresses", "component")


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve login names and IP addresses into identities to avoid double-counting visitors."""
    return resolve_identities(ACCESS_EVENTS.read(spark, data_dir))
