"""Exact copies and repeated lines against plain Python readings of the rules."""

import hashlib
import re
from collections import defaultdict

import pytest

from fencepost.llm.chunk_dedup import CHUNK, drop_exact_copies, mark_exact_copies
from fencepost.llm.line_dedup import drop_repeated_lines


@pytest.fixture(scope="module")
def rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    made = [None, "", " \n", "a b", "ab", "a\tb\v", "A b", "Ü" * 9000, "Ü" * 9000 + " ", "x." * 3000, "x. " * 3000, "This line is repeated often.\nx\n"]
    made += [f"  this LINE is repeated often.\r\n{i}\nThis line is repeated often." for i in range(5)] + ["é" * 19, "É" * 20] * 3
    return [(r.doc_id, r.text) for r in table] + [(1_000_000 + i, text) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, "en", 1) for row in rows], "doc_id long, text string, hash string, n int")


def test_exact_copies_equal_grouping_by_text(documents, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = {}
    for text, members in groups.items():
        for _, doc_id in members:
            keep = min(members)[1]
            expected[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(text.encode()).hexdigest())
    found = {r.doc_id: tuple(r)[1:] for r in mark_exact_copies(documents).collect()}
    assert found == expected
    left = drop_exact_copies(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {doc_id for doc_id, e in expected.items() if e[2]}


def test_chunks_cover_the_text_and_follow_content():
    text = "".join(f"sentence{i}of{i * 7919 % 1000}." for i in range(900))
    cut = lambda t: [m.group() for m in re.finditer(CHUNK, t)]
    assert "".join(cut(text)) == text
    assert max(map(len, cut(text + "x" * 9999))) == 4096
    assert len(set(cut(text)) - set(cut("inserted." + text))) <= 3  # later cuts fall into the same places


def test_repeated_lines_equal_plain_rule(documents, rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for row in drop_repeated_lines(documents).collect():
        lines = (dict(rows)[row.doc_id] or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(left), "\n".join(left))


def test_rows_without_id_repeated_rows_and_empty_tables(spark, documents):
    odd = spark.createDataFrame([(None, "a"), (None, "a "), (5, "a"), (5, "a"), (None, None)], "doc_id long, text string")
    found = mark_exact_copies(odd).collect()
    assert len(found) == 5
    assert {r.group_size for r in found if r.doc_id == 5} == {4}
    assert drop_repeated_lines(odd).count() == 5
    assert mark_exact_copies(documents.limit(0)).count() == drop_repeated_lines(documents.limit(0)).count() == 0
