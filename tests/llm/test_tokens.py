"""Token output against the tokenizer libraries, and exact round trips."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridwatch.llm.piece_bpe import PieceBpe, piece_tokens
from gridwatch.llm.queries import tokenizer_file
from gridwatch.llm.token_files import WordTokens, pack, read_token_files, unpack, write_token_files

PARTS = ["a", "B", "the", "ing", " ", "  ", "     ", "\n", "\t", "é", "É", "ß", "İ", "中", "😀", "▁", "\x00", "12", ".,", "'s", "!",
         "<|endoftext|>", " ", "́", "return", "("]


def _texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return tokenizer_file("piece_bpe_32k.model")


def test_backtracking_equals_the_library(pieces):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=pieces), PieceBpe(pieces)
    for text in _texts(5000):
        ids = library.encode(text)
        assert own.encode(text) == ids, ascii(text)
        assert own.decode(ids) == library.decode(ids), ascii(text)


def test_piece_tokens_of_odd_rows(odd_documents, no_documents, pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = piece_tokens(odd_documents, pieces).collect()
    assert len(rows) == 10
    for row in rows:
        assert list(row.ids) == library.encode(texts[row.doc_id])
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert piece_tokens(no_documents, pieces).count() == 0


def test_packing_is_exact():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 1000):
        for top in (1, 2, 50_000, 2**32 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            ids[::40] = top - 1
            assert (unpack(pack(ids)) == ids).all()
    assert (unpack(pack(ids), 2, 4) == ids[256:512]).all()


def test_words_encode_like_whole_texts():
    model = tokenizer_file("word_bpe_49k.json").decode()
    library, words = Tokenizer.from_str(model), WordTokens(model)
    for text in _texts(5000):
        own = b"".join(words[w] for w in text.encode().split())
        assert np.frombuffer(own, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_token_files_hold_every_document_in_order(odd_documents, no_documents, scratch_dir, spark):
    model = tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(model)
    write_token_files(odd_documents, model, f"{scratch_dir}/files")
    rows = sorted(read_token_files(spark.read.parquet(f"{scratch_dir}/files")).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    start = 0
    for row in rows:
        ids = np.array([*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(no_documents, model, f"{scratch_dir}/none")
    assert read_token_files(spark.read.parquet(f"{scratch_dir}/none")).count() == 0
