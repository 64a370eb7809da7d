"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import prefilter_by_keys, small_side, sanitize_text
from footfall.llm.warc.source import COLUMN_TYPES, WarcSource
from footfall.llm.workers import distribute_package
from footfall.operators.joins import lookup_join
from footfall.session import materialize

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")``. Also enables filter pushdown for Python data sources."""
    distribute_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python sources in the calling thread's active session; a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read the given ``columns`` of the records under ``path`` that match ``where``.

    Content blocks are decoded only for matching records, and only if ``columns`` includes a block
    column. A non-standard column is read as a string from the header of that name (null if absent).
    """
    register_warc(spark)
    schema = ", ".join(
        f"`{column}` {COLUMN_TYPES.get(column, 'STRING')}" for column in columns
    )
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        partitionBytes=partition_bytes, pushFilters=True
    )
    # The generator is a pushdown barrier, so every query on the result pushes only this predicate.
    return (
        reader.schema(schema)
        .load(path)
        .filter(where)
        .select(F.inline(F.array(F.struct("*"))))
    )


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    gzip_level: int = 4,
) -> None:
    """Append a record per row of ``page_id``, ``url`` and ``html`` to the archives in ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits that refer to it. Smaller pages, duplicates of the smallest id and
    pages with a null id are always responses. A null URL is written as ``about:blank``. The id is
    stored in the ``Page-Id`` header.
    """
    register_warc(pages.sparkSession)
    captured_utc = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = F.lit(captured_utc.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    pages = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    # Find duplicates by shuffling digests rather than payloads. Hot keys are combined map-side.
    originals = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )

    def build_record_id(id_col: str) -> Column:
        md5_hex = F.md5(F.concat_ws(" ", date, "digest", F.col(id_col).cast("string")))
        as_uuid = F.regexp_replace(
            md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "$1-$2-3$3-8$4-$5"
        )
        return F.format_string("<urn:uuid:%s>", as_uuid)

    is_revisit = F.col("original") < F.col("page_id")
    candidates, non_candidates = prefilter_by_keys(
        pages, [F.col("digest")], originals.select("digest")
    )
    candidates = lookup_join(candidates, small_side(originals), ["digest"], "left")
    records = candidates.unionByName(non_candidates, allowMissingColumns=True).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        date.alias("date"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, build_record_id("original")).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.col("page_id").cast("string"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADERS, F.length("payload"))
        .cast("binary")
        .alias("http_headers"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").option("gzipLevel", gzip_level).save(
        path
    )


def read_pages(
    spark: SparkSession,
    path: str,
    extract: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content`` is ``extract`` applied to the full payload. A revisit takes its content from the
    original response, whose page id is in ``refers_to``; both are null if that response is missing.
    Ids are returned as strings. Each payload is decoded once, and revisits need only their headers.
    """
    page_columns = ["page_id", F.col("target_uri").alias("url"), "record_type"]

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["page_id", "target_uri", "record_type", *extra_columns]
        return read_warc(spark, path, columns, F.col("record_type") == record_type)

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *page_columns, "record_id", extract(F.col("payload")).alias("content")
        )
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_columns, F.col("refers_to").alias("record_id")
        )
    )
    originals = (
        responses.join(
            small_side(revisits.select("record_id").distinct()), "record_id", "semi"
        )
        .groupBy("record_id")
        .agg(F.first("page_id").alias("refers_to"), F.first("content").alias("content"))
    )
    resolved = lookup_join(revisits, originals, ["record_id"], "left")
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")
