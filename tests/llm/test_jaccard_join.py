"""The similarity join against comparison of all pairs, and components against a search of the graph."""

import random
import re
import tracemalloc
from itertools import combinations
from types import SimpleNamespace

import pyarrow as pa
import pytest

from fencepost.llm import jaccard_join
from fencepost.llm.components import components
from fencepost.llm.jaccard_join import similar_texts


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {n: top(n) for n in nodes}


def shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    choose = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    made = [None, "", " \n", "one", "One", "one two", "a b c d e", "A B  C\td e", "a b c d e f"]
    for _ in range(80):  # many loosely similar copies of one text, some linked only through others
        copy = [*base]
        for _ in range(choose.randint(0, 4)):
            copy[choose.randrange(60)] = f"x{choose.randrange(10**6)}"
        made.append(" ".join(copy[choose.randint(0, 6) :]))
    return [(r.doc_id, r.text) for r in table] + [(10**6 + i, text) for i, text in enumerate(made)]


def test_links_equal_those_of_all_pairs(spark, rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    links = []
    for (a, x), (b, y) in combinations(sets.items(), 2):
        if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
            links.append((a, b))
    component = smallest_reachable(sets, links)
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n int, answer string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(documents).collect()}
    assert found == {doc_id: (len(s), component[doc_id]) for doc_id, s in sets.items()}


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f"), (None, None)]
    found = sorted(map(tuple, similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == [(3, 2, 3), (3, 2, 3), (9, 2, 3), (None, 0, None), (None, 2, None)]
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_stars_and_pairs(spark):
    choose = random.Random(6)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, n) for n in range(200, 290)] + [(5, 5), (900, 901), (901, 900)]
    links += [(choose.randrange(2000, 2100), choose.randrange(2000, 2100)) for _ in range(60)]
    choose.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert found == smallest_reachable({n for link in links for n in link}, links)


def test_shingles_of_many_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(jaccard_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    choose = random.Random(2)
    texts = [" ".join(str(choose.randrange(10**5)) for _ in range(1000)) for _ in range(3000)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    del texts
    tracemalloc.start()
    for _ in jaccard_join._blocks(8, 5)([batch]):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000, peak
