"""Packing and token files against the tokenizer applied text by text."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallybook.llm.common import new_path
from tallybook.llm.packing import best_fit, pack_documents, pack_pieces, packed_documents
from tallybook.llm.token_files import read_tokens, token_digests, write_tokens
from tallybook.llm.tokens import tokenizer_path

TEXTS = [
    None, "", " \n", "The cat, the CAT. the cat!", "l'Été à la plage...", "Straße İstanbul ΣΣ", "éà ño",
    "it's we're 12,5 3.14 a.b., c.,", " nbsp em \x1c sep \x85 next", "<|endoftext|> tail <|startoftext|>", "日本語 \U0001f600 ok.",
    "word " * 5000, "x" * 3000, "× ÷ a×b",
]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 * i, t, "extra", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, ids string, length int")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {10 * i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_files_round_trip(spark, docs, ids):
    path = new_path(spark, "round-trip")
    write_tokens(docs, path, tokenizer_path(), end_id=1)
    back = read_tokens(spark, path)
    assert {r["doc_id"]: r["ids"] for r in back.collect()} == {d: i + [1] for d, i in ids.items()}
    start, want = 0, []
    for doc, own in sorted(ids.items()):
        want.append((doc, start, len(own) + 1, crc(own + [1])))
        start += len(own) + 1
    assert sorted(tuple(r) for r in token_digests(back).collect()) == want


def test_pieces_cover_documents_and_fill_sequences(docs, ids):
    rows = pack_documents(docs, max_tokens=512).collect()
    for doc, own in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        parts = [(own + [0])[r["start"]:r["start"] + r["length"]] for r in pieces]
        assert sum(parts, []) == own + [0] and parts == [r["ids"] for r in pieces]
        assert all(r["length"] == 512 for r in pieces[:-1])
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 512 and len(sequences) == -(-sum(len(i) + 1 for i in ids.values()) // 512)


def test_packed_table_has_ids_and_their_digest(spark, docs, ids):
    folder = new_path(spark, "packed")
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = packed_documents(spark, folder).collect()
    assert all(r["ids_crc32"] == crc(r["ids"]) for r in rows)
    for doc, own in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert sum((r["ids"] for r in pieces), []) == own + [0]


def test_every_capacity_binds():
    lengths = np.array([5, 5, 5, 5, 1, 1, 1, 1])
    sequence, _ = best_fit(lengths, (20, 2, 1000))
    assert np.bincount(sequence).max() == 2
    sequence, _ = best_fit(lengths, (20, 8, 50))
    assert max((lengths[sequence == s] ** 2).sum() for s in set(sequence)) <= 50
    with pytest.raises(ValueError):
        best_fit(np.array([21]), (20, 8, 1000))


def test_repeated_rows_and_no_rows(spark):
    pieces = spark.createDataFrame([(1, 0, 4), (1, 0, 4), (2, 0, 4)], "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, max_tokens=8).collect()
    assert len(packed) == 3 and len({(r["sequence_id"], r["offset"]) for r in packed}) == 3
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
