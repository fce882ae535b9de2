"""The pipeline's stages on the small documents table and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.dtypes == columns, name
        docs = corpus_pipeline.materialize(docs, "test")
        counts.append(docs.count())
    assert counts[1] >= 0.99 * counts[0] and counts[2] < counts[1] and counts[3] < counts[2]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert last.count() == docs.count()


def test_columns_named_like_added_ones_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr(
        "*", "concat('s', doc_id) as score", "doc_id + 1 as n_words", "array(doc_id) as items", "doc_id * 2 as _size", "lang as lang_pred", "'x' as `a.b`"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes, name
        same = "score = concat('s', doc_id) and n_words = doc_id + 1 and items = array(doc_id) and _size = doc_id * 2 and lang_pred <=> lang"
        assert kept.count() == kept.where(same).count() > 0, name


def test_run_survives_odd_rows(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and got.count() > 0


def test_run_on_no_documents(spark, tmp_path, small):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copy_stage_keeps_different_documents_without_unique_ids(spark, small):
    one, two, three = ("the river bends past the old mill", "seven lamps burn in an empty hall", "nobody counted the boats that night")
    rows = [(None, one, "a"), (None, two, "b"), (5, three, "c"), (5, one, "d"), (5, three, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string")
    got = corpus_pipeline.without_near_copies(spark, docs, small)
    assert got.dtypes == docs.dtypes
    assert sorted(r.text for r in got.collect()) == sorted([one, two, three])


def test_ids_of_kept_documents_are_not_broadcast(spark, tiny):
    kept = corpus_pipeline.without_near_copies(spark, spark.read.parquet(f"{tiny}/documents.parquet"), tiny)
    assert kept.collect()
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
