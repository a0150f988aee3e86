"""Ranked search against a plain computation over all documents."""

import math
import random
import re
from collections import Counter

from fencepost.llm import ranked_search
from fencepost.llm.ranked_search import rank_documents


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_ranking(documents, items, limit):
    counted = [(doc_id, terms(text)) for doc_id, text in documents]
    n, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            norm = 50 + 50 * sum(c.values()) * n // words
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


def test_ranking_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 4)  # so that the items need several bundles
    choose = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["the", "The", "of-the", "Äpfel", "漢字", "x_1", "don't"]
    text = lambda n: " ".join(words[min(int(choose.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    documents = [(i * 3, text(choose.choice((1, 5, 40, 400)))) for i in range(400)]
    documents += [(2000, None), (2001, ""), (2002, " -- "), (2003, documents[0][1]), (2004, documents[0][1])]
    items = [(i, text(12)) for i in range(15)] + [(100, None), (101, "nowhere"), (102, "the THE the")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, block int, score int").repartition(4)
    found = rank_documents(frame, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, weight int"), limit=7)
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items, 7)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "green"), (3, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (5, "fox"), (None, "red")], "item_id long, text string")
    found = sorted(map(tuple, rank_documents(documents, items).collect()))
    assert [row[:3] for row in found] == [(5, 1, 1), (5, 2, 1)]
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
