"""The stages of the corpus pipeline on small rows with known faults."""

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    clean = ["the river runs past the old mill and the children play on its banks all summer long " + " ".join(f"{w}{i}" for w in ("stone", "leaf", "cloud")) for i in range(12)]
    clean = [" ".join(f"{word}{i}" if k % 3 else word for k, word in enumerate(text.split())) for i, text in enumerate(clean)]
    leak = "which of these four planets has the longest day and the shortest year of all"
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(clean)]
    rows += [(100, clean[0] + " ", "en", "a", 1), (101, clean[1] + " again", "en", "b", 1), (102, f"see {leak} now", "en", "a", 1), (103, "12 / 34", None, None, None), (104, None, "en", "a", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        left.append({r.doc_id for r in docs.collect()})
    ids = set(range(12))
    assert left[0] == ids | {100, 101, 102}
    assert left[1] == ids - {0} | {100, 101, 102}  # of equal texts the longest stays
    assert left[2] == left[1] - {101}
    assert left[3] == left[2] - {102}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[3]


def test_no_text_is_lost_for_want_of_labels_or_distinct_ids(spark, tmp_path):
    """Copies go row by row: of each text one row stays, whatever ids the rows have."""
    texts = [" ".join(f"{word}{i}" for word in ("river", "mill", "bank", "summer", "stone", "leaf", "cloud")) for i in range(6)]
    leak = "which of these four planets has the longest day and the shortest year of all"
    rows = [(7, texts[0]), (7, texts[1]), (8, texts[0]), (8, texts[2]), (None, texts[3]), (None, texts[3]), (9, texts[4]), (9, texts[4]), (5, leak), (5, texts[5])]
    documents = spark.createDataFrame([(*row, None, 1) for row in rows], "doc_id long, text string, lang string, row int")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = stages["language identification"](spark, documents, str(tmp_path))
    assert left.count() == len(rows)
    for name in ("exact deduplication", "similarity join"):
        assert sorted(r.text for r in stages[name](spark, left, str(tmp_path)).collect()) == sorted([*texts, leak])
    clean = stages["benchmark decontamination"](spark, documents, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted((i or 0, text) for i, text in rows if text != leak)
