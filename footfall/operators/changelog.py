"""Build and apply changelogs, in which ``is_add`` marks each row as an addition or a retraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return retractions for rows only in ``old_df`` and additions for rows only in ``new_df``.

    Neither snapshot may contain duplicate rows.
    """
    changelog_df = old_df.withColumn("is_add", F.lit(False)).unionByName(
        new_df.withColumn("is_add", F.lit(True))
    )
    changed_df = _net_counts(changelog_df).filter(F.col("balance") != 0)
    return changed_df.withColumn("is_add", F.col("balance") > 0).drop("balance")


def changes_across_versions(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build a changelog from versioned snapshots keyed by ``keys``, such as window and rank.

    Assumes that a key is never deleted once it appears. When its ``value_cols`` differ from the
    previous version, a retraction and an addition are emitted, both under the newer version.
    """
    new_values = F.struct(*value_cols)
    old_values = F.col("old")
    lagged_df = snapshots_df.withColumn(
        "old", F.lag(new_values).over(Window.partitionBy(*keys).orderBy(version_col))
    )
    change_pair = F.array(
        F.struct(F.lit(False).alias("is_add"), old_values.alias("row")),
        F.struct(F.lit(True).alias("is_add"), new_values.alias("row")),
    )
    changes_df = lagged_df.filter(~new_values.eqNullSafe(old_values)).select(
        *keys, version_col, F.inline(change_pair)
    )
    return changes_df.filter(F.col("row").isNotNull()).select(
        *keys, version_col, "is_add", "row.*"
    )


def apply_changelog(changelog_df: DataFrame) -> DataFrame:
    """Return the rows that remain after each retraction cancels a matching addition."""
    return _net_counts(changelog_df).filter(F.col("balance") > 0).drop("balance")


def _net_counts(changelog_df: DataFrame) -> DataFrame:
    data_cols = [name for name in changelog_df.columns if name != "is_add"]
    net_count = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return changelog_df.groupBy(*data_cols).agg(net_count.alias("balance"))
