"""Validation of the raw asset and fault change feeds.

Each message is a full row image as comma-separated text without quoting.
A message is either a typed change record or a reject carrying the first rule
it breaks; every distinct ``seq`` lands in exactly one of the two.  Messages
re-delivered under the same ``seq`` are identical and count once; they are dropped after
parsing, so the shuffle moves typed columns and not the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.functions import parsing as P

ASSET_FIELD_COUNT = 16
FAULT_FIELD_COUNT = 9


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``seq``; copies under one ``seq`` are identical."""
    return feed.dropDuplicates(["seq"])


def _asset_rules(p: Column) -> list[tuple[str, Column]]:
    lat = P.as_decimal_number(P.field(p, 3))
    lon = P.as_decimal_number(P.field(p, 4))
    flag = F.lower(P.field(p, 12))
    return [
        ("field_count", F.size(p) == ASSET_FIELD_COUNT),
        ("id", P.as_long(P.field(p, 0)).isNotNull()),
        ("position", lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)),
        ("date", P.optional_datetime_ok(P.field(p, 9)) & P.optional_datetime_ok(P.field(p, 10))
         & P.optional_datetime_ok(P.field(p, 15))),
        ("deleted_flag", P.is_blank(flag) | flag.isin(*P.TRUE_FLAGS, *P.FALSE_FLAGS)),
    ]


def _fault_rules(p: Column) -> list[tuple[str, Column]]:
    return [
        ("field_count", F.size(p) == FAULT_FIELD_COUNT),
        ("id", P.as_long(P.field(p, 0)).isNotNull()),
        ("error_key", ~P.is_blank(P.field(p, 1))),
        ("open_flag", P.field(p, 2).isin("t", "f")),
        ("date", P.as_datetime(P.field(p, 3)).isNotNull() & P.optional_datetime_ok(P.field(p, 5))),
        ("asset_id", P.as_long(P.field(p, 4)).isNotNull()),
    ]


def _checked(feed: DataFrame, rules_of) -> DataFrame:
    """All messages, copies included, with their fields and the first rule they break."""
    msgs = feed.withColumn("_p", P.fields(F.col("value")))
    return msgs.withColumn("reason", _first_broken(rules_of(F.col("_p"))))


def _asset_record(p: Column) -> list[Column]:
    flag = F.lower(P.field(p, 12))
    return [
        P.as_long(P.field(p, 0)).alias("id"),
        P.as_decimal_number(P.field(p, 3)).alias("latitude"),
        P.as_decimal_number(P.field(p, 4)).alias("longitude"),
        P.as_datetime(P.field(p, 9)).alias("installation_date"),
        P.as_datetime(P.field(p, 10)).alias("commissioning_date"),
        flag.isin(*P.TRUE_FLAGS).alias("is_deleted"),
        P.as_datetime(P.field(p, 15)).alias("last_modified_on"),
    ]


def _fault_record(p: Column) -> list[Column]:
    return [
        P.as_long(P.field(p, 0)).alias("id"),
        P.field(p, 1).alias("error_key"),
        (P.field(p, 2) == F.lit("t")).alias("is_open"),
        P.as_datetime(P.field(p, 3)).alias("first_reported_on"),
        P.as_long(P.field(p, 4)).alias("asset_id"),
        P.as_datetime(P.field(p, 5)).alias("closed_on"),
    ]


def parse_asset_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed asset change records of the valid messages.

    Columns: seq, id, latitude, longitude, installation_date,
    commissioning_date, is_deleted, last_modified_on (plus ``keep``).
    """
    checked = _checked(feed, _asset_rules).filter(F.col("reason").isNull())
    p = F.col("_p")
    return distinct_messages(checked.select("seq", *_asset_record(p), *keep))


def asset_feed_rejects(feed: DataFrame) -> DataFrame:
    """Asset messages failing validation: seq, reason, value."""
    return distinct_messages(_checked(feed, _asset_rules).filter(F.col("reason").isNotNull())
                             .select("seq", "reason", "value"))


def parse_fault_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fault change records of the valid messages.

    Columns: seq, id, error_key (exact text), is_open, first_reported_on,
    asset_id, closed_on (plus ``keep``, e.g. ``value`` or ``arrived_at``).
    """
    checked = _checked(feed, _fault_rules).filter(F.col("reason").isNull())
    p = F.col("_p")
    return distinct_messages(checked.select("seq", *_fault_record(p), *keep))


def fault_feed_rejects(feed: DataFrame) -> DataFrame:
    """Fault messages failing validation: seq, reason, value."""
    return distinct_messages(_checked(feed, _fault_rules).filter(F.col("reason").isNotNull())
                             .select("seq", "reason", "value"))


def _with_verdict(feed: DataFrame, rules_of, record_of, keep: tuple[str, ...] = ()) -> DataFrame:
    checked = _checked(feed, rules_of)
    return distinct_messages(checked.select("seq", *record_of(F.col("_p")), "reason",
                                            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), *keep))


def check_asset_feed(feed: DataFrame) -> DataFrame:
    """All asset messages in one pass: typed fields, the first rule broken and, for rejects, the text."""
    return _with_verdict(feed, _asset_rules, _asset_record)


def check_fault_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All fault messages in one pass: typed fields, the first rule broken and, for rejects, the text (plus ``keep``)."""
    return _with_verdict(feed, _fault_rules, _fault_record, keep)


def accepted(checked: DataFrame) -> DataFrame:
    """The typed records of checked messages."""
    return checked.filter(F.col("reason").isNull()).drop("reason", "value")


def rejected(checked: DataFrame) -> DataFrame:
    """The checked messages that break a rule."""
    return checked.filter(F.col("reason").isNotNull()).select("seq", "reason", "value")
