"""Token counts of whole texts by two finite-state transducers compiled from a tokenizer file.

The tokenizer first splits a text into pieces and then merges the bytes of each piece.

1. A *splitting* transducer of eight states marks where pieces begin.  It runs over chunks of the
   text side by side.  A chunk does not know its first state, so it works out a map from every
   state to the one it ends in.  A parallel prefix scan composes these maps, which gives each
   chunk its first state.
2. A *counting* transducer reads the bytes of a piece.  Each transition carries by how much the
   number of tokens changes, so a piece's count is the sum along its path.  It is deterministic
   and finite, but most of it is never reached; states are therefore compiled when first met.

A state of the counting transducer holds every token that could still end in a later byte: how much
of it has been read, the token before it, and the count there.  Among the tokens that end in a byte
exactly one is right: the one that merging the bytes of the token before it and its own would
leave apart.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from gridwatch.llm.text import documents, map_batches, text_slices

CHUNK = 128
MOST_TRANSITIONS = 1_000_000
MOST_PIECES = 500_000

# Code points that no valid text holds stand for the end of a text and for special tokens.
_END, _SPECIAL = "\ud800", "\ud801"

# Symbols: letter, number, other; apostrophe before one or two letters of an English ending; white
# space before more white space or an end; a space or another white space before anything else; end.
_LETTER, _NUMBER, _OTHER, _ENDING1, _ENDING2, _BLANKS, _SPACE, _BLANK, _STOP = range(9)
# States: a piece has just ended; inside letters, numbers, others; after a space that joins what
# follows; inside white space; one or two letters before the end of an English ending.
_FRESH, _LETTERS, _NUMBERS, _OTHERS, _JOINING, _BLANK_RUN, _ONE_LEFT, _TWO_LEFT = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) for symbol * 8 + state."""
    to = np.array([_LETTERS, _NUMBERS, _OTHERS, _ONE_LEFT, _TWO_LEFT, _BLANK_RUN, _JOINING, _FRESH, _FRESH], np.uint8)
    follow = np.repeat(to, 8).reshape(9, 8)
    begins = np.ones((9, 8), bool)
    for symbol, state in ((_LETTER, _LETTERS), (_NUMBER, _NUMBERS), (_OTHER, _OTHERS), (_BLANKS, _BLANK_RUN)):
        begins[symbol, state] = False
    begins[[_LETTER, _NUMBER, _OTHER], _JOINING] = False
    for apostrophe in (_ENDING1, _ENDING2):  # part of a run of other characters, not an ending
        begins[apostrophe, [_OTHERS, _JOINING]] = False
        follow[apostrophe, [_OTHERS, _JOINING]] = _OTHERS
    begins[:, [_ONE_LEFT, _TWO_LEFT]] = False
    follow[:, _ONE_LEFT], follow[:, _TWO_LEFT] = _FRESH, _ONE_LEFT
    return follow.ravel(), begins.ravel()


_FOLLOW, _BEGINS = _splitter()


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions where a piece begins, for symbols that start afresh."""
    n = len(symbols)
    chunks = -(-n // CHUNK)
    padded = np.full(chunks * CHUNK, _STOP, np.intp)
    padded[:n] = symbols
    steps = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * 8
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for step in steps:
        maps = _FOLLOW[step[:, None] + maps]
    reach = 1
    while reach < chunks:
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)])
        reach *= 2
    state = np.concatenate([[_FRESH], maps[:-1, _FRESH]])
    begins = np.empty((CHUNK, chunks), bool)
    for i, step in enumerate(steps):
        begins[i] = _BEGINS[step + state]
        state = _FOLLOW[step + state]
    return np.flatnonzero(begins.T.ravel()[:n])


class PieceCounts(dict):
    """Number of tokens of a piece, by its bytes: the counting transducer and the pieces it met."""

    def __init__(self, model: dict) -> None:
        super().__init__()
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        # Byte-level models write a byte as this character.
        as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.rank, self.trie = {}, [{}]
        self.token_at: dict[int, bytes] = {}
        for i, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[bytes(map(as_byte.get, left)), bytes(map(as_byte.get, right))] = i
        for token in {left + right for left, right in self.rank} | {bytes([b]) for b in range(256)}:
            node = 0
            for b in token:
                node = self.trie[node].setdefault(b, len(self.trie))
                if node == len(self.trie):
                    self.trie.append({})
            self.token_at[node] = token
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.apart.clear()
        self.transitions = 0
        self.start: dict = {}
        self.states = {((0, b"", 0),): self.start}
        self.items = {id(self.start): ((0, b"", 0),)}

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``: join the neighbours of lowest rank, the leftmost first, while any are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            least = min(ranks)
            if least == len(self.rank):
                break
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, before: bytes, token: bytes) -> bool:
        found = self.apart.get((before, token))
        if found is None:
            found = self.apart[before, token] = self.merge(before + token) == ([before, token] if before else [token])
        return found

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """The transition of ``state`` on ``byte``: the next state and the change in tokens."""
        items, last, change = [], None, 0
        for node, before, behind in self.items[id(state)]:  # the longest first
            node = self.trie[node].get(byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if last is None and token is not None and self._stay_apart(before, token):
                last, change = token, 1 - behind
            if self.trie[node]:
                items.append((node, before, behind))
        key = (*[(node, before, behind + change) for node, before, behind in items], (0, last, 0))
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = {}
            self.items[id(following)] = key
        state[byte] = following, change
        self.transitions += 1
        return following, change

    def __missing__(self, piece: bytes) -> int:
        if self.transitions > MOST_TRANSITIONS:
            self._forget()
        state, n = self.start, 0
        for byte in piece:
            state, change = state.get(byte) or self._compile(state, byte)
            n += change
        if len(piece) <= 32:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens as a byte-level BPE file of the tokenizers library gives them.

    Strings of special tokens inside a text count as one token each.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Regex, pre_tokenizers

        spec = json.loads(tokenizer)
        split = spec["pre_tokenizer"]
        if (spec["model"]["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("token counts need a byte-level BPE tokenizer without normalizer and prefix space")
        self.pieces = PieceCounts(spec["model"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        # The library itself says which characters are letters, numbers and white space.
        self.kind = np.full(0x110000, _OTHER, np.uint8)
        for kind, members in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_BLANK, r"\s")):
            split = pre_tokenizers.Split(Regex(f"[^{members}]+"), "removed")
            for first in range(0, 0x40000, 0x800):  # no letter, number or white space lies beyond
                if first != 0xD800:
                    for _, (a, b) in split.pre_tokenize_str("".join(map(chr, range(first, first + 0x800)))):
                        self.kind[first + a:first + b] = kind
        self.kind[[ord(_END), ord(_SPECIAL)]] = _STOP

    def symbols(self, points: np.ndarray) -> np.ndarray:
        kind = self.kind[points]
        after = np.append(kind[1:], _STOP)
        out = kind.copy()
        blank = kind == _BLANK
        out[blank & ((after == _BLANK) | (after == _STOP))] = _BLANKS
        out[blank & (out == _BLANK) & (points == 32)] = _SPACE
        quote = np.flatnonzero(points == ord("'"))
        letters = np.append(points, [0, 0]).astype(np.int64)
        one, two = letters[quote + 1], letters[quote + 2]
        out[quote[np.isin(one, [*map(ord, "stmd")])]] = _ENDING1
        out[quote[np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = _ENDING2
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text."""
        joined = _END.join([*texts, ""])
        if self.special:
            joined = self.special.sub(_SPECIAL, joined)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        start = piece_starts(self.symbols(points))
        at = np.zeros(len(points) + 1, np.int64)
        np.cumsum(1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000), out=at[1:])
        data, edges = joined.encode("utf-8", "surrogatepass"), at[np.append(start, len(points))].tolist()
        first = points[start]
        ends, special = first == ord(_END), first == ord(_SPECIAL)
        own = np.flatnonzero(~(ends | special)).tolist()
        tokens = special.astype(np.int64)
        tokens[own] = [*map(self.pieces.__getitem__, [data[edges[i]:edges[i + 1]] for i in own])]
        return np.diff(np.cumsum(tokens)[ends], prepend=0)


@lru_cache(maxsize=1)
def token_counter(tokenizer: str) -> TokenCounter:
    """The transducers of this Python worker, as far as its earlier tasks compiled them."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Size of every text in tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Returns one row per row of
    ``docs``, repeated rows included: doc_id, n_bytes (UTF-8), n_tokens and over_limit.  Null texts count
    as empty and have no tokens; a row without an id keeps its null id; columns other than
    ``doc_id`` and ``text`` are ignored.  Texts are cut into slices of about 1 MB, and a longer
    text is a slice of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batch):
        counter = token_counter(shared.value)
        for a, b, data, offsets in text_slices(batch.column("text")):
            body = data.tobytes()
            n = counter.count([body[i:j].decode() for i, j in zip(offsets, offsets[1:])])
            yield {"doc_id": batch.column("doc_id").slice(a, b - a), "n_bytes": np.diff(offsets), "n_tokens": n,
                   "over_limit": n > limit}

    return map_batches(documents(docs), run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
