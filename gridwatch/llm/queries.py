"""Corpus jobs over a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwatch.llm.class_model import class_model_scores
from gridwatch.llm.decontamination import benchmark_matches
from gridwatch.llm.line_cleaning import clean_lines
from gridwatch.llm.near_duplicates import near_duplicates
from gridwatch.llm.piece_bpe import piece_tokens
from gridwatch.llm.quality import quality_scores
from gridwatch.llm.ranked_search import ranked_search
from gridwatch.llm.repeated_lines import drop_repeated_lines
from gridwatch.llm.repeated_passages import drop_repeated_passages
from gridwatch.llm.text import id_remainder
from gridwatch.llm.token_counts import count_tokens
from gridwatch.llm.token_files import read_token_files, write_token_files
from gridwatch.llm.toxicity import toxicity_scores
from gridwatch.session import work_dir
from gridwatch.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _with_fold(scores: DataFrame, modulus: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (id_remainder(F.col("doc_id"), modulus) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def class_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every text under class bigrams, a seventh of the ids held out."""
    return class_model_scores(read(spark, data_dir, "documents"), id_remainder(F.col("doc_id"), 7) == 2)


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every text and whether it stays after cleaning by line."""
    return clean_lines(read(spark, data_dir, "documents")).drop("cleaned")


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that share 80 % of their four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), width=4, percent=80)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of the text decoded from them."""
    return piece_tokens(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, read the files back and digest every document."""
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), path, end_id=1)
    return read_token_files(spark.read.parquet(path))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without 50-word passages of earlier documents."""
    return drop_repeated_passages(read(spark, data_dir, "documents"), width=50).drop("kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in training texts."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def kernel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every text; a third of the ids is held out from the labels."""
    labels = read(spark, data_dir, "labels").filter(id_remainder(F.col("doc_id"), 3) != 1)
    return _with_fold(quality_scores(read(spark, data_dir, "documents"), labels), 3, 1)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier three-line passage."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))


def subword_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every text; a fifth of the ids is held out from the labels."""
    labels = read(spark, data_dir, "labels").filter(id_remainder(F.col("doc_id"), 5) != 0)
    return _with_fold(toxicity_scores(read(spark, data_dir, "documents"), labels), 5, 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every text in tokens, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), limit=1024)
