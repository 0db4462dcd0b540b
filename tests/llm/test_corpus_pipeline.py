"""Which rows the pipeline's duplicate stages keep."""

import corpus_pipeline

PROSE = " ".join(f"w{n}" for n in range(40))


def _kept(spark, stage, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return sorted(stage(spark, table, "").collect(), key=str)


def test_exact_duplicates_keep_null_ids_and_one_of_repeated_rows(spark):
    rows = [(1, "same", "a"), (2, "Same", "b"), (2, "same", "b"), (None, "same", "c"), (None, "alone", "d"), (None, "twice", "e"), (None, "twice", "e"), (2, "other", "f")]
    got = _kept(spark, corpus_pipeline.drop_exact_duplicates, rows)
    assert [(r.doc_id, r.text.lower(), r.source) for r in got] == [(2, "other", "f"), (2, "same", "b"), (None, "alone", "d"), (None, "twice", "e")]


def test_near_duplicates_keep_null_ids_and_one_of_repeated_rows(spark):
    near = PROSE + " more"
    rows = [(7, PROSE, "a"), (3, near, "b"), (3, near, "b"), (None, PROSE, "c"), (None, "quite another text of six words", "d"), (None, "", "e"), (3, "some text that is not like it", "f")]
    got = _kept(spark, corpus_pipeline.drop_near_duplicates, rows)
    assert sorted((r.source, r.doc_id) for r in got) == [("b", 3), ("d", None), ("e", None), ("f", 3)]


def test_all_stages_take_null_and_repeated_ids(spark, tmp_path):
    texts = [f"{PROSE.replace('w', chr(97 + n))} and so on." for n in range(8)]
    rows = [(None, texts[0], "a"), (None, texts[1], "b"), (4, texts[2], "c"), (4, texts[3], "d"), (5, None, "e"), (6, texts[4], None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((p.doc_id for p in pieces), key=str) == [4, 4, 6, None, None]
    assert {p.offset for p in pieces if p.length} and all(p.length > 1 for p in pieces)
