"""Near copies by sketches against comparison of all pairs."""

import random
import re
from itertools import combinations

from fencepost.llm.sketch_dedup import least_overlap, near_copies


def shingles(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components_of_all_pairs(sets):
    group = {doc_id: doc_id for doc_id in sets}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for (a, x), (b, y) in combinations(sets.items(), 2):
        if 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y)) > 0 and 100 * len(x & y) >= 85 * len(x | y):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {doc_id: top(doc_id) for doc_id in sets}


def made_texts():
    choose = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A B\tc", "a b c d", passage]
    texts += [f"{passage} " + " ".join(f"own{n}-{i}" for i in range(choose.randint(1, 60))) for n in range(60)]  # a common passage
    for words in (12, 30, 40, 300):  # copies of one text, some linked only through others
        base = [f"w{words}-{i}" for i in range(words)]
        for _ in range(60):
            copy = [*base]
            for _ in range(choose.randint(0, 2 + words // 40)):
                copy[choose.randrange(words)] = f"x{choose.randrange(10**6)}"
            texts.append(" ".join(copy[choose.randint(0, 3) :]))
    return texts


def test_groups_equal_those_of_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text) for r in table[:400]] + [(10**6 + i, text) for i, text in enumerate(made_texts())]
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = components_of_all_pairs(sets)
    documents = spark.createDataFrame([(*row, "x", b"y") for row in rows], "doc_id long, text string, value string, set_key binary").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(documents).collect()}
    assert found == {doc_id: (len(s), component[doc_id], component[doc_id] == doc_id) for doc_id, s in sets.items()}


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (3, "another text of its own"), (9, "A b c d"), (None, None)]
    found = sorted(map(tuple, near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == [(3, 2, 3, True), (3, 2, 3, True), (3, 3, 3, True), (9, 2, 3, False), (None, 0, None, True), (None, 2, None, True)]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_at_the_threshold_share_enough_values():
    choose, least = random.Random(9), least_overlap(32, 85)
    for _ in range(3000):
        union = sorted(choose.sample(range(10**9), 1000))
        left_out = set(choose.sample(union, 150))
        halves = [[v for i, v in enumerate(union) if v not in left_out or i % 2 == side][:32] for side in (0, 1)]
        assert len(set(halves[0]) & set(halves[1])) >= least
