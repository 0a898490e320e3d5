"""Streams over file topics: snapshots, replay-safe sinks, restarts, stream equals batch."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from refinery.plans.athletes import publish_results
from refinery.plans.enrichment import GROUPS, OUTPUT, decode_results, enriched_aggregate, valid_athletes
from refinery.sources.topic import Topic, export_records, publish, read_topic, read_topic_stream
from refinery.streaming import enrichment as es
from refinery.streaming import runner, sinks

from tests.test_medallion import BIO, BIO_SCHEMA, RESULT_COLS, RESULTS


def _inputs(spark, scratch, copies=30):
    bio = spark.createDataFrame(BIO, BIO_SCHEMA)
    results = spark.createDataFrame(RESULTS * copies, RESULT_COLS)
    topic = Topic("results", "files", f"{scratch}/topic", records_per_file=10)
    publish_results(results.repartition(6), topic)
    return valid_athletes(bio), results, topic


def _rows(df):
    return sorted((tuple(r[c] for c in OUTPUT if c != "timestamp") for r in df.collect()), key=str)


def test_stream_equals_batch_and_snapshots_grow(spark, scratch):
    athletes, results, topic = _inputs(spark, scratch)
    stream = es.enrichment_stream(spark, topic, athletes, max_per_batch=20)
    es.run_snapshots(stream, f"{scratch}/history", f"{scratch}/ckpt")
    history = sinks.read_history(spark, f"{scratch}/history")
    batch = enriched_aggregate(decode_results(read_topic(spark, topic)), athletes)
    assert _rows(sinks.latest(history)) == _rows(batch) == _rows(enriched_aggregate(results, athletes))
    ids = sorted(r[0] for r in history.select("batch_id").distinct().collect())
    assert len(ids) > 1
    sizes = [history.where(F.col("batch_id") == i).count() for i in ids]
    assert sizes == sorted(sizes)


def test_fan_out_replay_does_not_duplicate(spark, scratch):
    athletes, _, topic = _inputs(spark, scratch, copies=2)
    out = Topic("out", "files", f"{scratch}/out")
    batch = spark.createDataFrame([("Judo", None, "Male", "BOR", 1.0, 2.0)],
                                  "sport string, medal string, sex string, country_noc string, "
                                  "avg_height double, avg_weight double").withColumn(
        "timestamp", F.current_timestamp())
    sink = sinks.fan_out(out, f"{scratch}/table", OUTPUT)
    sink(batch, 0)
    sink(batch, 0)  # the same batch id again, as after a failure
    assert sinks.read_history(spark, f"{scratch}/table").count() == 1
    assert read_topic(spark, out).count() == 2  # the topic is at-least-once; batch_id is in each message
    assert '"batch_id":0' in read_topic(spark, out).select(F.col("value").cast("string")).first()[0]


def test_upsert_ends_equal_to_complete_result(spark, scratch):
    athletes, results, topic = _inputs(spark, scratch)
    want = _rows(enriched_aggregate(results, athletes))
    for every in (1, 3, 1000):  # a base after each batch, after every third, never
        stream = es.enrichment_stream(spark, topic, athletes, max_per_batch=20)
        es.run_upsert(stream, f"{scratch}/upsert{every}", f"{scratch}/ckpt_u{every}",
                      compact_every=every)
        assert _rows(sinks.read_upserted(spark, f"{scratch}/upsert{every}", GROUPS)) == want


def test_upsert_replay_and_null_keys(spark, scratch):
    cols = "k string, j string, v double"
    sink = sinks.upsert(f"{scratch}/t", ["k", "j"], compact_every=2)
    sink(spark.createDataFrame([("a", None, 1.0), ("b", "x", 2.0)], cols), 0)
    second = spark.createDataFrame([("a", None, 3.0), (None, None, 4.0)], cols)
    sink(second, 1)  # writes a base as well
    sink(second, 1)  # the same batch again, as after a failure
    sink(spark.createDataFrame([(None, None, 5.0)], cols), 2)
    got = sorted(map(tuple, sinks.read_upserted(spark, f"{scratch}/t", ["k", "j"]).collect()), key=str)
    assert got == sorted([("a", None, 3.0), ("b", "x", 2.0), (None, None, 5.0)], key=str)


def test_unfinished_folders_are_ignored(spark, scratch):
    cols = "k string, v double"
    upsert, history = sinks.upsert(f"{scratch}/t", ["k"], compact_every=1), sinks.history(f"{scratch}/h")
    for sink in (upsert, history):
        sink(spark.createDataFrame([("a", 1.0)], cols), 0)
        sink(spark.createDataFrame([("a", 2.0)], cols), 1)
    for folder in ("t/base/batch_id=2", "h/batch_id=2"):  # as a write that was cut off leaves them
        os.makedirs(f"{scratch}/{folder}/_temporary")
    assert [tuple(r) for r in sinks.read_upserted(spark, f"{scratch}/t", ["k"]).collect()] == [("a", 2.0)]
    latest = sinks.read_latest(spark, f"{scratch}/h")
    assert [tuple(r) for r in latest.collect()] == [("a", 2.0, 1)]
    assert all("batch_id=1/" in f for f in latest.inputFiles())


def test_restart_counts_every_message_once(spark, scratch):
    bio = valid_athletes(spark.createDataFrame(BIO, BIO_SCHEMA))
    results = spark.createDataFrame(RESULTS * 10, RESULT_COLS)
    topic = Topic("results", "files", f"{scratch}/topic_r", records_per_file=7)
    publish_results(results, topic)

    def run():
        es.run_snapshots(es.enrichment_stream(spark, topic, bio, max_per_batch=7),
                         f"{scratch}/hist_r", f"{scratch}/ckpt_r")

    run()
    publish_results(results, topic)
    run()
    run()
    latest = sinks.latest(sinks.read_history(spark, f"{scratch}/hist_r"))
    doubled = spark.createDataFrame(RESULTS * 20, RESULT_COLS)
    assert _rows(latest) == _rows(enriched_aggregate(doubled, bio))


def test_sink_error_fails_the_query(spark, scratch):
    athletes, _, topic = _inputs(spark, scratch, copies=1)

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    q = runner.start(es.enrichment_stream(spark, topic, athletes), f"{scratch}/ckpt_e", broken, "complete")
    try:
        runner.run_to_end(q)
    except Exception as err:
        assert "sink down" in str(err)
    else:
        raise AssertionError("the query should fail")


def test_queries_run_together_and_stop_with_a_failing_one(spark, scratch):
    _, _, topic = _inputs(spark, scratch, copies=1)
    both = threading.Barrier(2, timeout=60)  # passed only while both queries are in a micro-batch

    def start(name, sink, **options):
        return runner.start(read_topic_stream(spark, topic), f"{scratch}/ckpt_{name}", sink, **options)

    runner.run_together(*[start(name, lambda batch, batch_id: both.wait()) for name in ("a", "b")])

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    endless = start("c", lambda batch, batch_id: None, available_now=False)
    with pytest.raises(Exception, match="sink down"):
        runner.run_together(endless, start("d", broken))
    assert not endless.isActive


def test_a_batch_takes_no_more_records_than_asked(spark, scratch):
    _, results, topic = _inputs(spark, scratch)
    es.run_batch_sizes(spark, topic, f"{scratch}/sizes", f"{scratch}/c", max_per_batch=25)
    sizes = [r.messages for r in sinks.read_history(spark, f"{scratch}/sizes").collect()]
    assert sum(sizes) == results.count() and 10 < max(sizes) <= 20  # two files of at most ten records
    with pytest.raises(ValueError, match="up to 10 records"):
        es.run_batch_sizes(spark, topic, f"{scratch}/sizes", f"{scratch}/c", max_per_batch=9)


def test_fan_out_offsets_are_unique_and_repeat_with_a_batch(spark, scratch):
    out = Topic("out", "files", f"{scratch}/out")
    rows = spark.range(40).repartition(3)
    sink = sinks.fan_out(out, f"{scratch}/table", ["id"])
    for batch_id in (0, 1, 2):
        sink(rows, batch_id)
    ids = read_topic(spark, out).select("partition", "offset")
    assert ids.count() == ids.distinct().count() == 120
    sink(rows, 2)  # delivered again
    ids = read_topic(spark, out).select("partition", "offset")
    assert ids.count() == 160 and ids.distinct().count() == 120


def test_refreshed_athletes_count_from_the_next_batch_on(spark, scratch):
    athletes, results, topic = _inputs(spark, scratch)
    calls = []

    def load():
        calls.append(1)
        return athletes

    found = es.refreshing_enrichment(spark, topic, load, f"{scratch}/partials", f"{scratch}/c", max_per_batch=20)
    assert _rows(found) == _rows(enriched_aggregate(results, athletes)) and len(calls) > 1
    taller = athletes.withColumn("height", F.col("height") + 10)
    publish_results(results, topic)
    found = es.refreshing_enrichment(spark, topic, lambda: taller, f"{scratch}/partials", f"{scratch}/c", max_per_batch=20)
    assert _rows(found) == _rows(enriched_aggregate(results, athletes.withColumn("height", F.col("height") + 5)))


def test_replayed_export_equals_the_batch_result(spark, scratch):
    athletes, results, topic = _inputs(spark, scratch)
    export_records(read_topic(spark, topic), f"{scratch}/export", 15)
    es.run_snapshots(es.replay_stream(spark, f"{scratch}/export", athletes), f"{scratch}/h", f"{scratch}/c")
    assert _rows(sinks.read_latest(spark, f"{scratch}/h")) == _rows(enriched_aggregate(results, athletes))


def test_publishing_twice_keeps_record_ids_unique(spark, scratch):
    topic = Topic("t", "files", f"{scratch}/topic_twice")
    rows = spark.createDataFrame([(None, f'{{"i":{i}}}') for i in range(50)], "key string, value string")
    from refinery.sources.topic import publish
    publish(rows.repartition(3), topic)
    publish(rows.repartition(5), topic)
    records = read_topic(spark, topic)
    assert records.count() == 100
    assert records.select("partition", "offset").distinct().count() == 100


def test_kafka_options_start_earliest_with_the_cap():
    from refinery.sources.topic import kafka_read_options
    topic = Topic("athlete_event_results", "kafka", options={"kafka.bootstrap.servers": "broker:9092"})
    opts = kafka_read_options(topic)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "athlete_event_results",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "50000"}
    assert "maxOffsetsPerTrigger" not in kafka_read_options(topic, None)


def test_console_stream_runs_until_stopped(spark, scratch):
    athletes, _, topic = _inputs(spark, scratch, copies=1)
    q = runner.start_console(es.enrichment_stream(spark, topic, athletes), f"{scratch}/ckpt_c", rows=5)
    try:
        q.processAllAvailable()
        assert q.isActive and q.lastProgress is not None
    finally:
        q.stop()


def test_replayed_upsert_batch_changes_nothing(spark, scratch):
    athletes, _, topic = _inputs(spark, scratch)
    stream = es.enrichment_stream(spark, topic, athletes)
    es.run_upsert(stream, f"{scratch}/t", f"{scratch}/c", compact_every=2)
    for turn in range(2):
        es.replay_upsert(spark, stream, f"{scratch}/t", f"{scratch}/c", f"{scratch}/again{turn}")
    # Every batch brings the same rows, so no average changes after the first that has its group.
    changes = spark.read.parquet(f"{scratch}/t/changes")
    assert changes.count() == sinks.read_upserted(spark, f"{scratch}/t", GROUPS).count()


def test_a_stream_keeps_one_state_partition_for_each_core_and_leaves_the_session_as_it_was(spark, scratch):
    topic = Topic("results", "files", f"{scratch}/topic_p")
    publish(spark.createDataFrame([(None, '{"sport":"Judo","athlete_id":1}')], "key string, value string"), topic)
    athletes = spark.createDataFrame([(1, "Male", 180.0, 80.0)], "athlete_id long, sex string, height double, weight double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        es.run_snapshots(es.enrichment_stream(spark, topic, athletes), f"{scratch}/p/history", f"{scratch}/p/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(os.listdir(f"{scratch}/p/checkpoint/state/0")) <= spark.sparkContext.defaultParallelism + 1
    assert [r.avg_height for r in spark.read.parquet(f"{scratch}/p/history").collect()] == [180.0]


def test_a_stream_never_collects_its_athletes(spark, scratch):
    """The rows of a micro-batch are sent to the athletes, not the other way round."""
    topic = Topic("results", "files", f"{scratch}/topic_b")
    publish(spark.createDataFrame([(None, '{"athlete_id":1}')], "key string, value string"), topic)
    athletes = spark.createDataFrame([(1, "Male", 180.0, 80.0)], "athlete_id long, sex string, height double, weight double")
    plan = es.enrichment_stream(spark, topic, athletes)._jdf.queryExecution().analyzed().toString()
    hinted = plan[plan.index("ResolvedHint"):] if "ResolvedHint" in plan else plan[plan.index("UnresolvedHint"):]
    assert plan.count("Hint") == 1 and "StreamingRelation" in hinted
