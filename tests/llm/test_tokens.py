"""Token ids, packing and the token store against plain encodings of whole texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fencepost.llm.packing import closest_fill, pack_documents
from fencepost.llm.token_store import Codes, read_token_store, write_token_store
from fencepost.llm.tokens import Encoder, tokenizer_file
from fencepost.session import work_dir


@pytest.fixture(scope="module")
def whole():
    """Ids of a whole text in one call."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    words = ["in", "the", "Überfahrt", "don't", "1234", "漢字", "...", "a" * 70]
    choose = random.Random(5)
    long = " ".join(choose.choice(words) for _ in range(3000))
    return [None, "", " ", "\n\n", "one", long, "one", *(" ".join(choose.choice(words) for _ in range(n)) for n in range(0, 900, 17))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def test_pieces_encode_like_whole_texts(whole):
    choose, encoder = random.Random(1), Encoder(tokenizer_file())
    signs = " \n\t\r \x1c\x85　ab'sé1. \n,漢\0<|endoftext|>"
    for _ in range(40):
        made = ["".join(choose.choice(signs) for _ in range(choose.randint(0, 14))) for _ in range(50)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(made)] == [whole(text) for text in made]


def test_closest_fill_equals_exhaustive_search():
    choose = random.Random(2)
    for _ in range(200):
        counts = {choose.randint(1, 30): choose.randint(0, 4) for _ in range(choose.randint(0, 6))}
        capacity = choose.randint(0, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        taken = closest_fill(counts, capacity)
        assert all(n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= capacity)


def test_packing_keeps_every_id_once_and_pads_little(documents, texts, whole):
    pieces = pack_documents(documents, window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc.pop(i * 3), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert ids == [*whole(text), 1]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    assert not by_doc
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    sizes = [sum(p.length for p in parts) for parts in by_sequence.values()]
    assert max(sizes) <= 256
    assert sum(size < 256 for size in sizes) <= 3  # the last sequence of each of three tasks


def test_codes_read_any_range():
    ids = np.random.default_rng(3).integers(0, 1 << 18, 5000).astype("<u4")
    ids[::3] %= 200
    codes = Codes(*Codes.build(ids))
    for start, end in [(0, 0), (0, 5000), (511, 513), (512, 1024), (4999, 5000), (17, 3001), (5000, 5000)]:
        assert codes.read(start, end).tolist() == ids[start:end].tolist()
    assert [int(codes.read(i, i + 1)[0]) for i in range(0, 5000, 7)] == ids[::7].tolist()


def test_store_returns_documents_in_order(spark, documents, texts, whole):
    folder = work_dir(spark, "token-store-test") + "/tokens"
    write_token_store(documents, folder)
    rows = sorted(read_token_store(spark, folder).collect(), key=lambda r: r.doc_id)
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = np.array([*whole(text), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (i * 3, start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert pack_documents(none).collect() == []
    folder = work_dir(spark, "token-store-test") + "/tokens"
    write_token_store(none, folder)
    assert read_token_store(spark, folder).collect() == []
