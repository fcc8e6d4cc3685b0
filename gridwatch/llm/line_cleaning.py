"""Line-first cleaning: judge every line, drop the failures, reject texts that lose too much."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from gridwatch.llm.text import IS_SPACE, Words, documents, map_batches, rolling, split_words, text_slices

SYMBOLS = b"#*$%&|<>"
BOILERPLATE = re.compile(
    rb"all rights reserved|copyright \(c\)|licensed under|cookie|javascript|terms of (use|service)"
    rb"|privacy policy|subscribe|sign (up|in)\b|log ?in\b|click here|read more|lorem ipsum", re.IGNORECASE)
NAVIGATION = re.compile(rb"\s(?:\||>|\xc2\xbb|\xe2\x80\xba|/)(?:\s|$)")
MARKS = re.compile(rb"[!?]{2,}|[#*$%&|<>]")

MAX_LOST_PERCENT = 30
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def line_fault(line: bytes) -> str | None:
    """The first rule a line breaks: punctuation, navigation or boilerplate.

    - punctuation: a mark such as ``!!``, ``%`` or ``#`` for every third word or more
    - navigation: a separator (``|``, ``>``, ``/``) standing alone for every third word or more
    - boilerplate: a phrase of licences, cookie notices, sign-up links and the like in
      a line of at most 40 words
    """
    n = len(line.split())
    if not n:
        return None
    if 3 * len(NAVIGATION.findall(line)) >= n:
        return "navigation"
    if 3 * len(MARKS.findall(line)) >= n:
        return "punctuation"
    return "boilerplate" if n <= 40 and BOILERPLATE.search(line) else None


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """Words inside runs of ``width`` words that occur at least twice in the text."""
    if len(words) <= width:
        return 0
    runs = rolling(words, width)
    in_order = np.sort(runs)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    repeated = np.isin(runs, twice)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(repeated)] |= repeated
    return int(covered.sum())


def per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.concatenate([[0], np.cumsum(marked)])[offsets]
    return total[1:] - total[:-1]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Clean every text of ``docs`` by line and decide whether the text stays.

    Returns doc_id, cleaned (the lines that pass), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines_removed, base_failed and kept, one row per
    input row.  A text is rejected when it has fewer than 50 words, when more than half of
    its words sit in repeated runs of three, or when its failed lines hold more than 30 % of its
    bytes.  Null and empty texts have no words and are rejected.
    """
    def run(batch):
        for a, b, data, offsets in text_slices(batch.column("text")):
            words: Words = split_words(data, offsets, lower=False)
            n_words = np.diff(words.ptr)
            repeated = np.array([repeated_words(words.of(i)) for i in range(b - a)])
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            duplicates, removed, lost, cleaned = [], [], [], []
            for i in range(b - a):
                seen, n_duplicates, passed, n_lost = set(), 0, [], 0
                lines = data[offsets[i]:offsets[i + 1]].tobytes().split(b"\n")
                for line in lines:
                    if line in seen:
                        n_duplicates += 1
                    elif line.strip():
                        seen.add(line)
                    if line_fault(line):
                        n_lost += len(line)
                    else:
                        passed.append(line)
                duplicates.append(n_duplicates)
                removed.append(len(lines) - len(passed))
                lost.append(n_lost)
                cleaned.append(b"\n".join(passed).decode())
            yield {
                "doc_id": batch.column("doc_id").slice(a, b - a), "cleaned": cleaned, "n_words": n_words,
                "word_chars": per_text(_STARTS_CHARACTER[data] & ~IS_SPACE[data], offsets),
                "n_symbols": per_text(_IS_SYMBOL[data], offsets), "n_dup_lines": duplicates,
                "n_repeat_words": repeated, "n_lines_removed": removed, "base_failed": failed,
                "kept": ~failed & (100 * np.array(lost) <= MAX_LOST_PERCENT * np.diff(offsets)),
            }

    return map_batches(documents(docs), run, "doc_id long, cleaned string, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long, n_lines_removed long, base_failed boolean, kept boolean")
