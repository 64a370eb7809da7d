"""Parsing and validation rules for the two raw line formats."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE

# Shop lines are "user_id,item_id,category_id,behavior,ts", with ts in epoch seconds.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_SHOP_NUMBERS_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},[^,]*,{_INTEGER_PATTERN}(?:,|\z)"
MAX_EPOCH_SECONDS = 9_999_999_999

# Log lines are "ip user unused time zone method url", with the day first and a numeric month.
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
_LOG_TIME_PATTERN = r"\A\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}\z"
_ZONE_OFFSET_PATTERN = r"\A[+-]\d{2}[0-5]\d\z"
MAX_ZONE_MINUTES = 18 * 60


@dataclass(frozen=True)
class LineFormat:
    """Rules for parsing ``raw_line`` into typed columns. Fields are not trimmed or unquoted."""

    feed: str
    separator: str
    field_count: int
    schema: str
    read_fields: Callable[[list[Column]], dict[str, Column]]
    find_fault: Callable[[list[Column]], Column]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and an error ``reason``, which is null for valid lines."""
        fields = [F.get("_fields", index) for index in range(self.field_count)]
        typed_cols = [
            value.alias(name) for name, value in self.read_fields(fields).items()
        ]
        split = F.split("raw_line", self.separator, self.field_count + 1)
        struct_df = lines.withColumn("_fields", split).withColumn(
            "_typed", F.struct(*typed_cols)
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing in each filter.
        typed_df = struct_df.select("*", F.inline(F.array("_typed")))
        return typed_df.withColumn("reason", self.find_fault(fields)).drop(
            "_fields", "_typed"
        )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for valid lines."""
    return parsed.filter(F.col("reason").isNull()).drop("raw_line", "reason")


def select_malformed_rows(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return parsed.filter(F.col("reason").isNotNull())


def select_valid_rows_or_fail(parsed: DataFrame) -> DataFrame:
    """Return the typed rows for all lines. The job fails when it reads a malformed line."""
    message = F.format_string("malformed line (%s): %s", "reason", "raw_line")
    return parsed.filter(
        F.assert_true(F.col("reason").isNull(), message).isNull()
    ).drop("raw_line", "reason")


def _parse_shop_fields(fields: list[Column]) -> dict[str, Column]:
    user, item, category, behavior, seconds = fields
    # A cast alone would accept padded numbers.
    is_numeric = F.col("raw_line").rlike(_SHOP_NUMBERS_PATTERN)
    ts = F.when(is_numeric, seconds.try_cast("bigint"))
    return {
        "user_id": F.when(is_numeric, user.try_cast("bigint")),
        "item_id": F.when(is_numeric, item.try_cast("bigint")),
        "category_id": F.when(is_numeric, category.try_cast("int")),
        "behavior": behavior,
        "ts": ts,
        "event_time": F.when(ts.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(ts)),
    }


def _shop_error_reason(fields: list[Column]) -> Column:
    has_invalid_number = (
        F.isnull("user_id")
        | F.isnull("item_id")
        | F.isnull("category_id")
        | F.isnull("ts")
    )
    return (
        F.when(fields[-1].isNull(), "short")
        .when(has_invalid_number, "number")
        .when(F.isnull("event_time"), "time")
    )


def _parse_zone_offset_ms(zone: Column) -> Column:
    minutes = zone.substr(2, 2).try_cast("int") * 60 + zone.substr(4, 2).try_cast("int")
    sign = F.when(zone.startswith("-"), -1).otherwise(1)
    return F.when(
        zone.rlike(_ZONE_OFFSET_PATTERN) & (minutes <= MAX_ZONE_MINUTES),
        sign * minutes * MINUTE,
    )


def _parse_log_fields(fields: list[Column]) -> dict[str, Column]:
    ip, user, _, time, zone, method, url = fields
    as_utc = F.try_to_timestamp(
        F.concat(time, F.lit("Z")), F.lit(LOG_TIME_FORMAT + "X")
    )
    event_time = F.when(time.rlike(_LOG_TIME_PATTERN), as_utc)
    return {
        "ip": ip,
        "user_id": user,
        "ts_ms": F.unix_millis(event_time),
        "http_method": method,
        "url": url,
        "event_time": event_time,
        "zoned_ts_ms": F.unix_millis(event_time) - _parse_zone_offset_ms(zone),
    }


def _log_error_reason(fields: list[Column]) -> Column:
    url = fields[-1]
    return F.when(url.isNull() | (url == ""), "short").when(
        F.isnull("event_time"), "time"
    )


SHOP_LINE_FORMAT = LineFormat(
    feed="behavior_lines",
    separator=",",
    field_count=5,
    schema="user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT,"
    " event_time TIMESTAMP",
    read_fields=_parse_shop_fields,
    find_fault=_shop_error_reason,
)
LOG_LINE_FORMAT = LineFormat(
    feed="access_lines",
    separator=" ",
    field_count=7,
    schema="ip STRING, user_id STRING, ts_ms BIGINT, http_method STRING, url STRING,"
    " event_time TIMESTAMP, zoned_ts_ms BIGINT",
    read_fields=_parse_log_fields,
    find_fault=_log_error_reason,
)
