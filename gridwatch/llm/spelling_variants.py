"""Spelling variants of a vocabulary, found exactly with a dictionary of trie-node pairs.

Two words are near when they differ by one inserted, deleted or replaced character.

1. Words are numbered as paths of two tries: one of the words and one of the words read backwards.
   In sorted order a word shares its first nodes with the word before it and adds
   the rest, so each part of a range-sorted table numbers its own nodes.  One row
   per part is enough to let nodes that reach over a border keep one number.
2. A word without its i-th character is a pair of integers: the node of what comes before and the
   backward node of what comes after.  A whole word cut in two is such a pair as well.
3. Words that skip a character and meet in a pair differ in that character.  A word that
   skips one and meets a whole word has one more.  Nothing else is near, so no candidate needs a check.

A pair is met by at most one word for each letter of the alphabet, which bounds every group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import documents, list_array
from gridwatch.session import materialize

LETTERS = "A-Za-z\\u00C0-\\u00FF"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """(doc_id, word): every run of Latin letters of at least ``least_length``, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_length},}})"), F.lit(1))
    return documents(docs).select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def trie_nodes(words: DataFrame, text: str) -> DataFrame:
    """Add ``nodes`` to distinct ``words``: the number of the trie node of each of the text's beginnings.

    Equal beginnings get equal numbers and others different ones, all above 0.  A text's last
    number rises with its place in code-point order.
    """
    schema = f"{text} string, part int, nodes array<long>"

    def run(batches):
        part, used, before, path = TaskContext.get().partitionId(), 0, "", []
        for batch in batches:
            nodes, ptr = [], [0]
            for word in batch.column(text).to_pylist():
                same, most = 0, min(len(word), len(before))
                while same < most and word[same] == before[same]:
                    same += 1
                new = len(word) - same
                path = path[:same] + [*range(used + 1, used + new + 1)]
                used, before = used + new, word
                nodes += path
                ptr.append(len(nodes))
            yield pa.RecordBatch.from_arrays([batch.column(text), pa.array([part] * len(batch), pa.int32()),
                                              list_array(np.array(nodes, np.int64), np.array(ptr))], names=[text, "part", "nodes"])

    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = materialize(words.select(text).repartitionByRange(partitions, text).sortWithinPartitions(text)
                        .mapInArrow(run, schema), "trie-nodes")

    # One row per part of the range split: small whatever the table holds.
    parts = (local.groupBy("part").agg(F.min(text).alias("first"), F.max(F.struct(text, "nodes")).alias("last"),
                                       F.max(F.element_at("nodes", -1)).alias("used")).orderBy("part").collect())
    borders, offset, before, path = [], 0, "", []
    for p in parts:
        same = next((i for i, (a, b) in enumerate(zip(before, p["first"])) if a != b), min(len(before), len(p["first"])))
        shared = path[:same]
        borders.append((p["part"], offset, shared))
        before, path = p["last"][text], [shared[n - 1] if n <= same else n + offset for n in p["last"]["nodes"]]
        offset += p["used"]
    borders = words.sparkSession.createDataFrame(borders, "part int, offset long, shared array<long>")
    return local.join(F.broadcast(borders), "part").select(text, F.transform("nodes", lambda n: F.when(
        n <= F.size("shared"), F.get("shared", (n - 1).cast("int"))).otherwise(n + F.col("offset"))).alias("nodes"))


def _near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are near and the most frequent of them, for words that have one.

    ``words`` has id, word, n, ahead and behind, the nodes of both tries from the root on.
    """
    size = F.size("ahead") - 1
    # The pairs of the cut word, and of the word without each character.  Any character of a run of
    # equal ones leaves the same rest, so only the last one is compared with whole words.
    cut = F.zip_with("ahead", F.reverse("behind"), lambda a, b: F.struct(a.alias("a"), b.alias("b"), F.lit(0).alias("kind")))
    last_of_run = lambda i: F.substring("word", i + 1, F.lit(1)) != F.substring("word", i + 2, F.lit(1))
    skip = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("ahead", i).alias("a"), F.get("behind", size - 1 - i).alias("b"), F.when(last_of_run(i), 2).otherwise(1).alias("kind")))
    pairs = words.select("id", "n", F.explode(F.concat(cut, skip)).alias("pair")).select("id", "n", "pair.*")

    met = pairs.groupBy("a", "b").agg(F.collect_list(F.struct("n", (-F.col("id")).alias("order"), "kind")).alias("met"))
    # Two words that skip a letter, or a cut word and one that skips the last of a run.
    near = lambda x, y: (x["order"] != y["order"]) & (x["kind"] + y["kind"] >= 2)
    found = (met.filter(F.size("met") > 1).select("met", F.explode("met").alias("own"))
             .select((-F.col("own.order")).alias("id"), F.filter("met", lambda other: near(F.col("own"), other)).alias("near"))
             .filter(F.size("near") > 0)
             .select("id", F.size("near").alias("k"), F.array_max("near").alias("best")))
    return found.groupBy("id").agg(F.sum("k").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) of (id, form) by doubling steps; forms grow in frequency, so there is no cycle."""
    known = forms.select("id", F.col("form").alias("root"))
    while True:
        ahead = known.select(F.col("id").alias("root"), F.col("root").alias("further"))
        step = materialize(known.join(ahead, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        known = step.select("id", "root")
        if step.filter("moved").isEmpty():
            return known


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of a corpus by likely spelling.

    ``words`` has one row per occurrence with a column ``word``; other columns are ignored.  Words shorter than
    ``least_length`` characters or seen less than ``least_count`` times are left out, as are null words.

    Returns one row per distinct word: word, form, root, n (occurrences), n_near (near words) and
    form_n.  ``form`` is the near word with most occurrences, the first in code-point order if
    several have as many, and null unless it occurs ``ratio`` times as often as the word.
    ``root`` follows forms to the last one and is the word itself if it has none.
    """
    counted = materialize(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                          .filter(F.col("n") >= least_count), "spelling-words")
    ahead = trie_nodes(counted, "word").withColumnRenamed("nodes", "ahead")
    behind = trie_nodes(counted.select(F.reverse("word").alias("drow")), "drow")
    numbered = materialize(
        counted.join(ahead, "word").join(behind.select(F.reverse("drow").alias("word"), F.col("nodes").alias("behind")), "word")
        .select("word", "n", F.element_at("ahead", -1).alias("id"), *[F.concat(F.array(F.lit(0).cast("bigint")), side).alias(side)
                                                                      for side in ("ahead", "behind")]), "spelling-words")

    own = numbered.select("id", "word", "n")
    scored = materialize(own.join(_near_words(numbered), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best")), "spelling-words")
    forms = scored.filter("best is not null").select("id", (-F.col("best.order")).alias("form"))
    chains = forms.join(_roots(forms), "id")
    named = (chains.join(own.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n")), "form")
             .join(own.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root"))
    return scored.join(named.select("id", "form_word", "root_word", "form_n"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
