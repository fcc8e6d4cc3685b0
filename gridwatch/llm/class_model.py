"""Brown class n-grams: how likely a text is, by word classes learned from the corpus.

The probability of a word is that of its class after the class of the word before, times
that of the word within its class.  Every word of the training texts has a class of its own choice.

Classes start from the exchange algorithm on a table of fixed size: move one word at a time to the
class that raises the likelihood of all class bigrams most, until few words move.  Its *units* are the
2,048 most frequent words, and all other words by their ending.  From there on every single word
chooses in Spark tasks (see :mod:`gridwatch.llm.word_classes`).  Only words that training never saw
take the class that most words with their ending have.

Scoring looks frequent words up in the task; only the others, which no single word dominates,
are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.text import Words, list_array, map_batches, word_slices
from gridwatch.llm.word_classes import label_of, label_pairs, learn_classes, unpack, word_blocks, word_labels, words_of
from gridwatch.session import materialize

FREQUENT = 1 << 17
OWN_UNIT = 2048
ENDINGS = 512
UNITS = OWN_UNIT + ENDINGS + 1
END = UNITS - 1
CLASSES = 64
ROUNDS = 6


def endings(words: Words) -> np.ndarray:
    """Number of each word's ending: a hash of its last two bytes."""
    last = words.data[words.end - 1].astype(np.uint32)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint32)
    return (((last * 256 + before) * np.uint32(0x9E3779B1)) >> np.uint32(23)).astype(np.int32)


@dataclass
class Lexicon:
    """The most frequent words in order of hash, with count and class."""

    word: np.ndarray
    count: np.ndarray
    kind: np.ndarray

    def look_up(self, words: Words, ending_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, class) of each word; count 0 and its ending's class if it is not among the frequent ones."""
        by_ending = ending_class[endings(words)]
        if not len(self.word):
            return np.zeros(len(words.hash), np.int64), by_ending
        key = words.hash.view(np.int64)
        at = np.minimum(np.searchsorted(self.word, key), len(self.word) - 1)
        found = self.word[at] == key
        return np.where(found, self.count[at], 0), np.where(found, self.kind[at], by_ending)


def with_ends(units: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of all texts with END after each text, and the places of these ends."""
    ends = ptr[1:] + np.arange(len(ptr) - 1)
    out = np.full(len(units) + len(ends), END)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = units
    return out, ends


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each unit; the last unit, END, keeps a class of its own, the last.

    ``pairs[a, b]`` counts unit b after unit a.  The likelihood of a class bigram model is
    sum N log N over class pairs minus the same sums over the classes' totals on either side.
    """
    pairs = pairs.astype(np.float64)
    total = pairs.sum(0) + pairs.sum(1)
    order = [u for u in np.argsort(-total, kind="stable") if u != len(pairs) - 1 and total[u] > 0]
    label = np.zeros(len(pairs), np.int64)
    label[order] = np.arange(len(order)) % classes
    label[-1] = classes
    member = np.eye(classes + 1)[label]
    after, before = pairs @ member, pairs.T @ member  # per unit, counts to and from each class
    table = member.T @ after

    def gain(old: np.ndarray, more: np.ndarray) -> np.ndarray:
        new = old + more
        return new * np.log(np.maximum(new, 1)) - old * np.log(np.maximum(old, 1))

    for _ in range(rounds):
        moved = 0
        for unit in order:
            old, own = label[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            change = gain(table, right).sum(1) + gain(table, left[:, None]).sum(0)
            diagonal = np.diag(table)
            change += gain(diagonal, right + left + own) - gain(diagonal, right) - gain(diagonal, left)
            # Every class keeps what it has to and from the unit, whatever class that is in.
            change -= gain(table.sum(1) + left, right.sum() + own) + gain(table.sum(0) + right, left.sum() + own)
            new = int(np.argmax(change[:classes]))
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                label[unit] = new
                after[:, old] -= pairs[:, unit]
                after[:, new] += pairs[:, unit]
                before[:, old] -= pairs[unit]
                before[:, new] += pairs[unit]
        if moved <= len(order) // 200:
            break
    return label


@dataclass
class ClassModel:
    """``step[a, b]``: log10 probability of class b after class a; ``norm``: log10 of what a word count
    in each class is divided by; ``ending_class``: class of unseen words."""

    lexicon: Lexicon
    ending_class: np.ndarray
    norm: np.ndarray
    step: np.ndarray


def _train(lexicon: Lexicon, table: np.ndarray, words: np.ndarray, strength: float = 20.0) -> ClassModel:
    """Estimate the model; class bigrams are smoothed towards the classes' own shares.

    ``words[e, c]`` is the number of different words with ending e in class c.
    """
    share = (table.sum(0) + 1) / (table.sum() + CLASSES + 1)
    step = np.log10((table + strength * share) / (table.sum(1, keepdims=True) + strength))
    # One more word than seen, so that an unseen word has a share of its class.
    norm = np.log10(table.sum(0) + np.append(words.sum(0), 0) + 1)  # the end is the only word of its class
    return ClassModel(lexicon, words.argmax(1).astype(np.uint8), norm, step)


def class_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a class bigram model learned from rows where ``held_out`` is false.

    Words are lower-cased (A-Z); every text ends with one more token.  Returns, one row per
    input row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by word frequency with one added to each count), score
    (log10 probability by the class model) and perplexity.  A null text is scored as an empty
    one.  Without training rows all tokens are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark = docs.sparkSession
    training = docs.filter(~F.col("held_out")).select("text")
    size = training.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    n_texts = size["texts"]

    def tokens_of(batch):
        for _, _, words in word_slices(batch.column("text"), lower=True):
            word, ending = (with_ends(x, words.ptr)[0] for x in (words.hash.view(np.int64), endings(words)))
            yield word.view(np.uint64), ending.astype(np.int16)

    blocks = word_blocks(training, tokens_of, size["bytes"])
    counts = words_of(blocks).filter(F.col("word") != END)
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    tokens, words_seen = totals["tokens"] + n_texts, totals["words"] + (n_texts > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n", "number").toArrow()
    table, ending_words, label = np.zeros((CLASSES + 1, CLASSES + 1)), np.zeros((ENDINGS, CLASSES), np.int64), np.zeros((1, 1), np.uint8)
    if n_texts:
        own_unit = np.sort(top["word"].to_numpy()[np.lexsort((top["word"].to_numpy(), -top["n"].to_numpy()))[:OWN_UNIT]])

        def units(batch):
            for block, data in zip(batch.column("block").to_pylist(), batch.column("words").to_pylist()):
                word, ending, _ = unpack([data], 3).view(np.int64)
                at = np.searchsorted(own_unit, word)
                own = np.append(own_unit, 0)[at] == word
                yield block, np.where(word == END, END, np.where(own & (at < len(own_unit)), at, OWN_UNIT + ending))

        unit = word_labels(blocks.select("block", "words"), units, np.uint16)
        unit_class = exchange(label_pairs(blocks, spark.sparkContext.broadcast(unit), UNITS))
        label, table = learn_classes(blocks, unit_class[unit].astype(np.uint8), CLASSES, ROUNDS)
    shared_label = spark.sparkContext.broadcast(label)

    def classify(batch):
        yield {c: batch.column(c) for c in ("word", "ending", "n")} | {"class": label_of(shared_label.value, batch.column("number").to_numpy())}

    classified = map_batches(counts, classify, "word long, ending int, n long, class int")
    for row in classified.groupBy("ending", "class").count().collect():
        ending_words[row["ending"], row["class"]] = row["count"]
    by_hash = np.argsort(top["word"].to_numpy())
    lexicon = Lexicon(*(x[by_hash] for x in (top["word"].to_numpy(), top["n"].to_numpy(), label_of(label, top["number"].to_numpy()))))
    model = spark.sparkContext.broadcast(_train(lexicon, table, ending_words))
    log_end = float(np.log10(n_texts + 1))

    def look_up(batch):
        m = model.value
        for a, b, words in word_slices(batch.column("text"), lower=True):
            count, kind = m.lexicon.look_up(words, m.ending_class)
            seen = np.concatenate([[0.0], np.cumsum(np.log10(count + 1.0))])[words.ptr]
            known = np.concatenate([[0], np.cumsum(count > 0)])[words.ptr]
            rare = np.flatnonzero(count == 0)
            rare_ptr = np.searchsorted(rare, words.ptr)
            place = rare - np.repeat(words.ptr[:-1], np.diff(rare_ptr))
            yield {"row": batch.column("row").slice(a, b - a), "doc_id": batch.column("doc_id").slice(a, b - a),
                   "held_out": batch.column("held_out").slice(a, b - a), "n_frequent": np.diff(known) + (n_texts > 0),
                   "log_count": np.diff(seen) + log_end, "kinds": [kind[i:j].tobytes() for i, j in zip(words.ptr[:-1], words.ptr[1:])],
                   "rare": list_array(words.hash.view(np.int64)[rare], rare_ptr), "place": list_array(place, rare_ptr)}

    parts = materialize(map_batches(
        docs.withColumn("row", F.monotonically_increasing_id()), look_up,
        "row long, doc_id long, held_out boolean, n_frequent long, log_count double, kinds binary, "
        "rare array<long>, place array<long>"), "class-model")
    rare = (parts.select("row", F.explode(F.arrays_zip("rare", "place")).alias("at"))
            .select("row", F.col("at.rare").alias("word"), F.col("at.place").alias("place"))
            .join(classified.select("word", "n", "class"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("log_rare"), F.count("*").alias("n_rare"),
                                F.collect_list(F.col("place") * 256 + F.col("class")).alias("classes")))

    def score(batch):
        m = model.value
        n_tokens, log_model = [], []
        for kinds, classes in zip(batch.column("kinds"), batch.column("classes")):
            kind = np.append(np.frombuffer(kinds.as_py(), np.uint8), CLASSES).astype(np.int64)
            if classes.is_valid:
                own = classes.values.to_numpy()
                kind[own >> 8] = own & 255
            n_tokens.append(len(kind))
            log_model.append(float((m.step[np.roll(kind, 1), kind] - m.norm[kind]).sum()))
        yield {c: batch.column(c) for c in ("doc_id", "held_out", "n_known", "log_count")} | {"n_tokens": n_tokens, "log_model": log_model}

    joined = parts.drop("rare", "place").join(rare, "row", "left").select(
        "doc_id", "held_out", "kinds", "classes", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_count") + F.coalesce("log_rare", F.lit(0.0))).alias("log_count"))
    return (map_batches(joined, score, "doc_id long, held_out boolean, n_tokens long, n_known long, log_count double, log_model double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_count") - F.col("n_tokens") * float(np.log10(tokens + words_seen + 1))).alias("base_score"),
                    (F.col("log_model") + F.col("log_count")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
