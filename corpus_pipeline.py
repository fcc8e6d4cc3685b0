"""Prepare a training corpus: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, data_dir) and returns what the next one works on; all but
the last return the columns of the documents table.  ``run`` writes every stage as Parquet below
the session's checkpoint folder, so a lost executor or a failed stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.decontamination import benchmark_matches
from gridwatch.llm.near_duplicates import near_duplicates
from gridwatch.llm.piece_bpe import piece_tokens
from gridwatch.llm.queries import read, tokenizer_file
from gridwatch.llm.repeated_lines import drop_repeated_lines
from gridwatch.llm.toxicity import toxicity_scores
from gridwatch.session import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    scores = materialize(toxicity_scores(docs, read(spark, data_dir, "labels")), "toxicity")
    return _without(docs, scores.filter("score >= 0.5"))


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages.  Documents with nothing else go; null and blank texts stay as they are."""
    return drop_repeated_lines(docs, drop_emptied=True)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = near_duplicates(docs, width=5, percent=80)
    return _without(docs, groups.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(docs, benchmark_matches(docs, read(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return piece_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeats),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's rows."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
