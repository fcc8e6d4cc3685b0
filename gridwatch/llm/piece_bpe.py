"""SentencePiece BPE encoding by backtracking, and decoding.

Merging pair by pair has to look at every pair again after each merge.  Here a text is walked
from left to right instead: take the longest piece that fits, check that it may stand
after the previous one, and go back when nothing fits.  Two pieces may stand side by side
when merging their joined text gives the same two pieces again.  Positions from which no
way led on are marked in a bitfield and never tried twice.  The result is the one that
merging gives.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache
from itertools import chain
from math import inf

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from gridwatch.llm.text import documents, map_batches

SPACE = "▁"
CACHED_SEGMENTS = 250_000


class PieceBpe:
    """Encoder and decoder for the serialized BPE model with byte fallback in ``model``."""

    def __init__(self, model: bytes) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        self.automaton = ahocorasick.Automaton()
        self.pieces, self.length = [""] * vocabulary.get_piece_size(), [0] * vocabulary.get_piece_size()
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            surface = b""
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                surface = bytes([value])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                self.ids[piece], self.score[piece] = i, vocabulary.get_score(i)
                self.automaton.add_word(piece, i)
                self.pieces[i], self.length[i] = piece, len(piece)
                surface = piece.replace(SPACE, " ").encode()
            self.surface.append(surface)
        self.automaton.make_automaton()
        # No piece goes on after a line feed or from a letter into a space, so a text falls
        # into segments there that are encoded, and remembered, by themselves.
        self.segments = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        if any(len(p) > 1 and "\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids):
            self.segments = re.compile(r"(?s).+")
        self.joined = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        # Two generations: when the newer one is full it replaces the older one.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.edges: dict[str, tuple[list[str], list[str], list[float], list[float]]] = {}
        self.fits: dict[int, bool] = {}
        self.names = [str(i) for i in range(len(self.surface))]

    def merge(self, text: str, steps: list[tuple[int, str]] | None = None) -> list[str]:
        """Join neighbours into pieces, best score first and then leftmost, until none is left.

        Adds every joined part and where it begins to ``steps``.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.score:
                    heapq.heappush(queue, (-self.score[joined], left, joined))

        for left in range(len(parts) - 1):
            offer(left)
        while queue:
            _, left, joined = heapq.heappop(queue)
            if parts[left] is None or after[left] >= len(parts) or parts[left] + parts[after[left]] != joined:
                continue
            right = after[left]
            if steps is not None:
                steps.append((left, joined))
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _edges(self, piece: str) -> tuple[list[str], list[str], list[float], list[float]]:
        """How the first and the last part of a piece grow while it is merged from characters.

        Returns the parts at its start, those at its end, and for each the score at which the
        next merge replaces it (-inf for the last one).
        """
        known = self.edges.get(piece)
        if known is None:
            starts, ends, start_until, end_until = [piece[0]], [piece[-1]], [], []
            steps: list[tuple[int, str]] = []
            self.merge(piece, steps)
            done: dict[int, tuple[int, float]] = {}  # by first character: where a part ends, and its weakest merge
            for at, joined in steps:
                middle, weakest = done.get(at, (at + 1, 0.0))
                until = min(self.score[joined], weakest, done.get(middle, (0, 0.0))[1])
                done[at] = (at + len(joined), until)
                if at == 0:
                    starts.append(joined)
                    start_until.append(until)
                if at + len(joined) == len(piece):
                    ends.append(joined)
                    end_until.append(until)
            whole = starts[-1] == piece
            known = self.edges[piece] = (starts, ends, start_until + [-inf], end_until + [-inf]) if whole else ([], [], [], [])
        return known

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces (``left`` may be empty).

        Only merges across the border could make a difference, so only the parts that touch
        it are merged again: the better of their next merges goes first, and a merge across
        the border that is better still means that the pieces do not fit.
        """
        starts, _, start_until, _ = self._edges(right)
        if not starts or not left:
            return bool(starts)
        _, ends, _, end_until = self._edges(left)
        score, i, j = self.score, 0, 0
        while True:
            across = score.get(ends[i] + starts[j])
            if across is not None and across > end_until[i] and across >= start_until[j]:
                return False
            if end_until[i] >= start_until[j]:
                if end_until[i] == -inf:
                    return True
                i += 1
            else:
                j += 1

    def _walk(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        n = len(text)
        options: list[list[int]] = [[] for _ in text]  # pieces from each position, the longest last
        for end, piece in self.automaton.iter(text):
            options[end + 1 - self.length[piece]].append(piece)
        length, fits = self.length, self.fits
        found: list[int] = []
        waiting = [options[0]]
        dead = bytearray(n + 1)
        at = left = 0
        while at < n:
            choices = waiting[-1]
            while choices:
                piece = choices.pop()
                end = at + length[piece]
                if dead[end]:
                    continue
                pair = left << 20 | piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(self.pieces[left], self.pieces[piece])
                if fit:
                    found.append(piece)
                    at, left = end, piece
                    if at < n:
                        waiting.append(options[at][:])
                    break
            else:
                dead[at] = 1
                waiting.pop()
                at -= length[found.pop()]
                left = found[-1] if found else 0
        return found

    def _longest(self, text: str) -> list[int] | None:
        """The longest piece at each step, if these pieces all fit; about half of all words."""
        found, left = [], 0
        for _, piece in self.automaton.iter_long(text):
            pair = left << 20 | piece
            fit = self.fits.get(pair)
            if fit is None:
                fit = self.fits[pair] = self._fit(self.pieces[left], self.pieces[piece])
            if not fit:
                return None
            found.append(piece)
            left = piece
        return found

    def _segment(self, text: str) -> tuple[int, ...]:
        """Ids of a segment that is not in the current cache."""
        found = self.older.get(text)
        if found is None:
            joined = self.joined
            cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined]
            if cuts:  # no piece holds these two characters in a row, so the sides are independent
                parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
                found = tuple(chain.from_iterable([self.known.get(part) or self._segment(part) for part in parts]))
            elif SPACE * 2 in text or not self.ids.keys() >= set(text):
                # Runs of spaces are pieces of equal score, where the order of merging decides.
                found = tuple(chain.from_iterable(
                    [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
                    for piece in self.merge(text)))
            else:
                found = tuple(self._longest(text) or self._walk(text))
        if len(self.known) >= CACHED_SEGMENTS:
            self.known, self.older = {}, self.known
        if len(self.fits) >= CACHED_SEGMENTS:
            self.fits.clear()
        if len(text) <= 64:
            self.known[text] = found
        return found

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(
            [self.known.get(s) or self._segment(s) for s in self.segments.findall(SPACE + text.replace(" ", SPACE))]))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that form no character become U+FFFD each."""
        surface = self.surface
        data = b"".join([surface[i] for i in ids])
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = _decode_bytewise(data)
        return text[1:] if text.startswith(" ") and ids[0] not in self.byte_ids else text


def _decode_bytewise(data: bytes) -> str:
    out = []
    while data:
        try:
            out.append(data.decode())
            break
        except UnicodeDecodeError as error:
            out.append(data[:error.start].decode() + "�")
            data = data[error.start + 1:]
    return "".join(out)


@lru_cache(maxsize=1)
def piece_bpe(model: bytes) -> PieceBpe:
    """The encoder of this Python worker, with the segments that its earlier tasks met."""
    return PieceBpe(model)


def piece_tokens(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    ``model`` is the content of a SentencePiece BPE model file.  Returns doc_id, n_tokens,
    ids (unless ``with_ids`` is false), ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text), one row per input row.  A null text is encoded as
    an empty one, which has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch):
        encoder = piece_bpe(shared.value)
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            rows = []
            for text in part.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append((ids if with_ids else None, len(ids), hashlib.sha256(",".join([encoder.names[i] for i in ids]).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
            yield {"doc_id": part.column("doc_id")} | dict(zip(["ids", "n_tokens", "ids_sha256", "decoded_sha256"], map(list, zip(*rows))))

    ids = "ids array<int>, " if with_ids else ""
    return map_batches(documents(docs), run, f"doc_id long, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string")
