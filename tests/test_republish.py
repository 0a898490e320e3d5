"""Only result rows that no message equals are published again. All rows are made up."""

from __future__ import annotations

import pytest

from refinery.plans import republish
from refinery.plans.athletes import publish_results
from refinery.sources.topic import Topic, publish, read_topic

from tests.test_medallion import RESULT_COLS, RESULTS

LARGE = ("2000 Summer Games", 41, None, "Judo", "Open, Men", 2**40, "é \"q\"\n", 2**41, "1.50", None, "True")


def test_missing_rows_are_published_once(spark, scratch, monkeypatch):
    rows = [*RESULTS, LARGE, LARGE, (*LARGE[:8], "1.5", None, "True"), (*LARGE[:8], "", None, "True")]
    results = spark.createDataFrame(rows, RESULT_COLS)
    topic = Topic("results", "files", f"{scratch}/topic")
    arrived = spark.createDataFrame([*RESULTS[:3], LARGE], RESULT_COLS)
    for _ in range(2):  # messages delivered twice
        publish_results(arrived, topic)
    publish(spark.createDataFrame([(None, v) for v in ("{bad", "", None, "null", '{"sport":"a"} x')],
                                  "key string, value string"), topic)
    with monkeypatch.context() as broken:
        broken.setattr(republish, "publish", lambda *a: (_ for _ in ()).throw(OSError("broker is away")))
        with pytest.raises(OSError):
            republish.republish_missing(spark, results, topic, f"{scratch}/failed")
    report = republish.republish_missing(spark, results, topic, f"{scratch}/first")
    assert (report.checked, report.published) == (len(rows), 4)
    sent = republish.decode_rows(spark.read.parquet(f"{scratch}/first"), results.schema)
    assert sorted(map(tuple, sent.collect()), key=str) == sorted({*rows} - {*RESULTS[:3], LARGE}, key=str)
    total = read_topic(spark, topic).count()
    assert republish.republish_missing(spark, results, topic, f"{scratch}/second").published == 0
    assert read_topic(spark, topic).count() == total == 8 + 5 + 4
