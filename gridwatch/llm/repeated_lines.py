"""Remove lines that repeat an earlier passage, with DataFrame functions only.

Every run of three consecutive lines (blank lines skipped) is hashed.  The first
occurrence of a run, by document id and position, stays; later ones mark the lines they
cover, overlapping runs merge, and marked lines are removed.  A line that belongs to any first
occurrence is never removed, so every passage of the corpus is still there once, in whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.session import materialize

BLANK = " \t\x0b\x0c\r"


def drop_repeated_lines(docs: DataFrame, width: int = 3, drop_emptied: bool = False) -> DataFrame:
    """Return ``docs`` with repeated lines cut from ``text``.

    All columns are kept as they are; ``text`` changes, and so does ``n_chars`` where there
    is one.  A passage is a run of ``width`` lines with text, compared without
    the blanks at their ends.  Blank lines inside a removed passage go with it.

    Null texts stay null, and texts with fewer than ``width`` lines stay as they are.
    A document whose lines all repeat earlier ones keeps its row with an empty text, or is left out
    with ``drop_emptied``; texts that were blank before stay in any case.
    Repeated rows with the same id and text count as one document.  Rows without an id
    come first in the order.
    """
    keyed = docs.select(F.struct("*").alias("row"))
    doc_id, text = F.col("row.doc_id"), F.col("row.text")
    digest = F.xxhash64(text)

    line = F.transform(F.split(text, "\n"), lambda l, i: F.struct(F.trim(l, F.lit(BLANK)).alias("line"), i.alias("at")))
    lines = keyed.select(doc_id.alias("id"), digest.alias("digest"), F.filter(line, lambda s: s["line"] != "").alias("lines"))
    runs = F.greatest(F.size("lines") - (width - 1), F.lit(0))
    windows = (lines.select("id", "digest", F.explode(F.arrays_zip(
        *[F.slice("lines", i + 1, runs).alias(f"line{i}") for i in range(width)])).alias("w"))
        .select("id", "digest", F.col("w.line0.at").alias("first"), F.col(f"w.line{width - 1}.at").alias("last"),
                F.xxhash64(*[F.col(f"w.line{i}.line") for i in range(width)]).alias("passage")))
    windows = materialize(windows, "repeated-lines")

    here = F.struct("id", "digest", "first")
    # Written out so that a passage shared by very many documents can be split in the join below.
    repeated = materialize(windows.groupBy("passage").agg(F.min(here).alias("origin"), F.count("*").alias("n"))
                           .filter("n > 1").drop("n"), "repeated-lines")
    covered = (windows.join(repeated, "passage")
               .select("id", "digest", here.eqNullSafe(F.col("origin")).alias("stays"), F.explode(F.sequence("first", "last")).alias("at"))
               .groupBy("id", "digest").agg(F.array_except(F.collect_set(F.when(~F.col("stays"), F.col("at"))),
                                                           F.collect_set(F.when(F.col("stays"), F.col("at")))).alias("covered"))
               .filter(F.size("covered") > 0))

    found = keyed.join(covered, doc_id.eqNullSafe(F.col("id")) & (digest == F.col("digest")), "left")
    split = found.select("row", "covered", F.split(text, "\n").alias("lines"))
    kept = split.select("row", "covered", "lines", F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "covered").alias("kept"))
    cleaned = F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    new = {"text": cleaned, "n_chars": F.when(F.col("covered").isNull(), F.col("row.n_chars")).otherwise(
        F.length(cleaned)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": cleaned}
    if drop_emptied:
        kept = kept.filter(F.col("covered").isNull() | F.exists("kept", lambda i: F.trim(F.get("lines", i), F.lit(BLANK)) != ""))
    return kept.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
