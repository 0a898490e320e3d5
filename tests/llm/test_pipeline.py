from __future__ import annotations

import random

import corpus_pipeline
from refinery.llm import simhash


def test_each_stage_drops_what_it_should_and_keeps_clean_documents(spark, tmp_path):
    """Documents are made up: clean ones, too short ones, near copies, shared lines and a benchmark passage."""
    pick = random.Random(8)

    def text(n):
        return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(n))

    passage = text(12)
    docs = [(i, text(90) + "\nshared line of all\n" + text(60)) for i in range(40)]
    docs += [(100, "too short"), (101, None), (102, docs[5][1]), (103, docs[6][1] + "."), (104, text(80) + " " + passage)]
    table = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(40))
    whole = dict(docs)
    assert found[0].text == whole[0]
    for i in range(1, 40):
        assert found[i].text == whole[i].replace("shared line of all\n", "")
        assert found[i].n_chars == len(found[i].text) and found[i].ids


def test_encoding_needs_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    coded = corpus_pipeline.encode_text(spark, docs, "")
    assert {r.doc_id: (r.text, bool(r.ids)) for r in coded.collect()} == {1: ("some text", True), 2: ("", False)}
    assert coded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "x y z"), (3, "p q r s"), (None, "x y z"),
            (None, "k l m"), (None, "k l m"), (None, None), (9, "own text here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (1, "a b c d"), (3, "x y z"), (3, "p q r s"), (None, "k l m"), (None, None), (9, "own text here")]))
