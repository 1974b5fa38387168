import corpus_pipeline
from orderloom.session import cut_lineage
from tests.conftest import data_dir


def test_every_stage_keeps_the_columns_and_takes_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns
        counts.append(docs.count())
    assert 0 < counts[-1] < counts[0] and counts == sorted(counts, reverse=True)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_no_documents_and_odd_rows(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for table in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES:
            table = cut_lineage(stage(spark, table, folder))
    assert table.count() > 0


def test_rows_without_id_or_with_a_repeated_one_are_documents_of_their_own(spark):
    """The texts are made up for the test."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in ("red", "blue", "green", "grey"))
    rows = [(None, a), (None, b), (1, c), (1, c), (2, d + "\n---"), (2, "short\n" + a), (3, d + "\n---")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id bigint, text string, n_chars bigint")
    classes = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in classes.collect()) == sorted([a, b, c, d + "\n---"])
    lines = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert lines.columns == docs.columns
    assert sorted(r.text for r in lines.collect()) == sorted([a, b, c, d + "\n---", "short"])


def test_texts_are_stored_again_only_for_repeated_or_missing_ids(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(corpus_pipeline, "cut_lineage", lambda df: stored.append(df) or df)
    for ids, times in (([1, 2, 3], 0), ([1, 2, 2], 1), ([1, None], 2)):
        rows = corpus_pipeline._with_row_keys(spark.createDataFrame([(i, "text") for i in ids], "doc_id bigint, text string"))
        assert len(stored) == times and rows.select("_row").distinct().count() == len(ids)
