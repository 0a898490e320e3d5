from __future__ import annotations

from refinery.llm import jobs, resampling
from refinery.llm.resampling import resample
from tests.llm.rows import SCHEMA, documents


def test_target_like_texts_are_drawn_and_the_share_is_exact(spark):
    """Texts are made up of two vocabularies; only the first is in the target."""
    rows = [(i, " ".join(f"{'good' if i % 4 else 'bad'}{(i * j) % 50}" for j in range(1, 60))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = docs.where("doc_id % 4 > 0 AND doc_id < 300").select("text")
    found = resample(docs, target, 0.5).collect()
    kept = [r.doc_id for r in found if r["kept"]]
    assert len(found) == 800 and len(kept) == 400
    assert sum(i % 4 == 0 for i in kept) == 0
    assert min(r.log_weight for r in found if r.doc_id % 4) > max(r.log_weight for r in found if r.doc_id % 4 == 0)


def test_equal_weights_draw_at_random_and_the_same_again(spark):
    docs = spark.createDataFrame([(i, "same text") for i in range(1000)], "doc_id bigint, text string")
    first, again, other = ({r.doc_id for r in resample(docs, docs, 0.3, seed=s).where("kept").collect()} for s in (1, 1, 2))
    assert first == again != other and len(first) == len(other) == 300
    assert 100 < sum(i < 500 for i in first) < 200


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = resample(docs, docs.select("text").limit(0), 1.0).collect()
    assert len(found) == docs.count() and all(r["kept"] for r in found)
    assert not any(r["kept"] for r in resample(docs, docs, 0.0).collect())
    assert resample(docs.limit(0), docs, 0.5).collect() == []


def test_all_good_documents_make_the_target(spark, scratch, monkeypatch):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "int(id % 12 > 0) AS quality")
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(resampling, "resample", lambda docs, target, share: target)
    assert jobs.resampled_documents(spark, scratch).count() == 11_000
