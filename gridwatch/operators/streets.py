"""The street dimension: names, serial ids, registration and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.operators.numbering import number_in_order


def street_key(name) -> F.Column:
    """Street identity: Unicode lower case, white space kept."""
    col = F.col(name) if isinstance(name, str) else name
    return F.lower(col)


def build_streets(assets: DataFrame) -> DataFrame:
    """Distinct non-empty lower-case street names, numbered 1.. in code-point
    order.  Deleted assets count too.  Columns: street_id, street_name."""
    names = (assets.select(street_key("street_name").alias("street_name"))
             .filter(F.col("street_name") != "").distinct())
    return number_in_order(names, ["street_name"], "street_id").select("street_id", "street_name")


def new_streets(streets: DataFrame, candidates: DataFrame) -> DataFrame:
    """The names that ``streets`` does not have yet, with their ids.

    ``candidates`` has (street_name lower case, first_seq): new names get ids
    after the current maximum in order of first_seq, then name.
    """
    new = (candidates.filter(F.col("street_name") != "")
           .groupBy("street_name").agg(F.min("first_seq").alias("first_seq"))
           .join(streets.select("street_name"), "street_name", "left_anti"))
    top = streets.agg(F.max("street_id")).first()[0] or 0
    added = number_in_order(new, ["first_seq", "street_name"], "street_id", start=top + 1)
    return added.select("street_id", "street_name")


def register_streets(streets: DataFrame, candidates: DataFrame) -> DataFrame:
    """``streets`` with the unseen names of ``candidates``, keeping existing ids."""
    return streets.unionByName(new_streets(streets, candidates))


def renumber_streets(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows`` with each street_id of the street table ``before`` replaced by the one in ``after``."""
    moved = (before.join(after.withColumnRenamed("street_id", "_new_id"), "street_name")
             .filter(F.col("street_id") != F.col("_new_id")).select("street_id", "_new_id"))
    return (rows.join(moved, "street_id", "left").withColumn("street_id", F.coalesce("_new_id", "street_id"))
            .select(rows.columns))


def attach_street(rows: DataFrame, streets: DataFrame, name_col: str = "street_name") -> DataFrame:
    """Add street_id by the case-insensitive street name of each row."""
    return rows.join(
        streets.withColumnRenamed("street_name", "_street_key"),
        street_key(name_col) == F.col("_street_key"), "inner").drop("_street_key")
