"""The enrichment stream: topic of result messages joined with valid athletes.

Messages are read from the earliest record with a cap per micro-batch,
decoded with the fixed result schema, joined with the static athlete side
and aggregated with the exact means of ``refinery.plans.enrichment``. Output
modes:

* ``snapshots`` — the complete aggregate after every micro-batch, kept per
  batch id in a history table (``latest`` gives the current result);
* ``changes`` — only the groups a batch changed, merged into a target table
  by group key.

Every query has its own durable checkpoint; stopping and restarting with the
same checkpoint continues where it stopped, counting no message twice.

The static athlete side should be a stored table (Parquet written by the
caller or a cached read), not a live database query: Spark re-evaluates it in
every micro-batch. ``refreshing_enrichment`` is the variant that re-reads it
on purpose, once per micro-batch, to follow changes of the dimension.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.aggregate import finish_means, mean_states, merge_states
from refinery.plans.athletes import publish_results
from refinery.plans.enrichment import (GROUPS, MEASURES, OUTPUT, classify_records, decode_results,
                                       enriched_aggregate, valid_athletes)
from refinery.sinks.tables import counting
from refinery.sources.topic import (DEFAULT_MAX_PER_BATCH, Topic, read_export_stream,
                                    read_topic_stream)
from refinery.streaming import runner, sinks


def store_athletes(bio: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the valid athletes of ``bio`` to ``path`` and return them as read from there.

    Every micro-batch reads its static side again, and so only what the enrichment uses.
    """
    valid_athletes(bio, strict).select("athlete_id", "sex", *MEASURES).write.mode("overwrite").parquet(path)
    return bio.sparkSession.read.parquet(path)


def enrichment_stream(spark: SparkSession, topic: Topic, athletes: DataFrame,
                      max_per_batch: int = DEFAULT_MAX_PER_BATCH) -> DataFrame:
    """Streaming aggregate of the topic's results with ``athletes`` (already validated)."""
    records = read_topic_stream(spark, topic, max_per_batch)
    return enriched_aggregate(decode_results(records), athletes)


def run_snapshots(stream: DataFrame, history_path: str, checkpoint: str,
                  name: str | None = None, available_now: bool = True):
    """Run a complete-mode aggregate, writing every snapshot to the history."""
    q = runner.start(stream, checkpoint, sinks.history(history_path), "complete", name, available_now)
    return runner.run_to_end(q) if available_now else q


def start_fan_out(stream: DataFrame, out_topic: Topic, store: str | sinks.BatchFn, checkpoint: str,
                  interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a complete-mode aggregate into an output topic and a table, until the caller stops it.

    ``store`` is a sink such as ``sinks.database``, or the path of a history
    table. ``interval`` is the time between micro-batches (``"10 seconds"``).
    """
    return runner.start(stream, checkpoint, sinks.fan_out(out_topic, store, OUTPUT), "complete", name,
                        available_now=False, processing_time=interval)


def run_fan_out(stream: DataFrame, out_topic: Topic, store: str | sinks.BatchFn, checkpoint: str,
                name: str | None = None):
    """The same over what the topic holds now."""
    q = runner.start(stream, checkpoint, sinks.fan_out(out_topic, store, OUTPUT), "complete", name)
    return runner.run_to_end(q)


def run_upsert(stream: DataFrame, table_path: str, checkpoint: str, name: str | None = None,
               compact_every: int = sinks.DEFAULT_COMPACT_EVERY, available_now: bool = True,
               interval: str | None = None):
    """Run an update-mode aggregate merged into the target table by group key.

    Groups whose averages a micro-batch doesn't change keep their row and its
    timestamp. Unless ``available_now``, the query runs until the caller stops it.
    ``sinks.read_upserted(spark, table_path, GROUPS)`` reads the table.
    """
    q = runner.start(stream, checkpoint, sinks.upsert(table_path, GROUPS, compact_every, ("avg_height", "avg_weight")),
                     "update", name, available_now, interval)
    return runner.run_to_end(q) if available_now else q


def replay_upsert(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str, copy: str) -> None:
    """Process the last micro-batch of an upsert query again; fail if the table then differs in any row.

    ``copy`` receives the reopened checkpoint.
    """
    before = sinks.read_upserted(spark, table_path, GROUPS).checkpoint()
    runner.reopen_last_batch(spark, checkpoint, copy)
    run_upsert(stream, table_path, copy)
    after = sinks.read_upserted(spark, table_path, GROUPS)
    differing = before.exceptAll(after).count() + after.exceptAll(before).count()
    if differing:
        raise RuntimeError(f"the replayed batch changed {differing} rows of {table_path}")


def start_quarantine(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                     max_per_batch: int = DEFAULT_MAX_PER_BATCH,
                     name: str | None = None) -> StreamingQuery:
    """Start writing every record whose value is not a JSON object, with its raw text.

    A separate append-mode query over the same topic, file sink with its own
    checkpoint: exactly once per record.
    """
    records = read_topic_stream(spark, topic, max_per_batch)
    bad = (classify_records(records).where(F.col("status") == "quarantine")
           .select("partition", "offset", "raw"))
    return runner.start(bad, checkpoint, None, "append", name, path=path)


def run_quarantine(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                   max_per_batch: int = DEFAULT_MAX_PER_BATCH,
                   name: str | None = None):
    """The same, waiting until what the topic holds now is done."""
    return runner.run_to_end(start_quarantine(spark, topic, path, checkpoint, max_per_batch, name))


def run_batch_sizes(spark: SparkSession, topic: Topic, path: str, checkpoint: str,
                    max_per_batch: int = DEFAULT_MAX_PER_BATCH):
    """Record how many records each micro-batch takes from the topic."""
    records = read_topic_stream(spark, topic, max_per_batch)
    q = runner.start(records.select("offset"), checkpoint, sinks.batch_sizes(path), "append")
    return runner.run_to_end(q)


def refreshing_enrichment(spark: SparkSession, topic: Topic,
                          load_athletes: Callable[[], DataFrame], partials_path: str,
                          checkpoint: str, max_per_batch: int = DEFAULT_MAX_PER_BATCH) -> DataFrame:
    """Enrichment that re-reads the athlete side in every micro-batch.

    Each batch joins its messages with the athletes as ``load_athletes()``
    returns them at that moment and stores exact partial sums per group
    under its batch id (replaced on replay). The result merges all partials,
    so a batch's rows are enriched with the dimension current when it ran.
    """
    measures = {"avg_height": "height", "avg_weight": "weight"}

    def write(batch: DataFrame, batch_id: int) -> None:
        athletes = load_athletes()
        decoded = decode_results(batch)
        pairs = (decoded.where(F.col("athlete_id").isNotNull())
                 .select(F.col("athlete_id").cast("long").alias("athlete_id"),
                         "sport", "medal", "country_noc")
                 .groupBy("athlete_id", "sport", "medal", "country_noc")
                 .agg(F.count(F.lit(1)).alias("_n")).hint("broadcast")
                 .join(athletes.select(F.col("athlete_id").cast("long").alias("athlete_id"),
                                       "sex", F.col("height").cast("double").alias("height"),
                                       F.col("weight").cast("double").alias("weight")),
                       "athlete_id"))
        (mean_states(pairs, GROUPS, measures, weight="_n")
         .write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}"))

    records = read_topic_stream(spark, topic, max_per_batch)
    runner.run_to_end(runner.start(records, checkpoint, write, "append"))
    out = finish_means(merge_states(spark.read.parquet(partials_path), GROUPS, measures), measures, digits=1)
    return out.withColumn("timestamp", F.current_timestamp()).select(*OUTPUT)


def replay_stream(spark: SparkSession, export_path: str, athletes: DataFrame,
                  files_per_batch: int = 2) -> DataFrame:
    """Streaming aggregate over a topic exported to replay files."""
    # A task reads a file whole, so the records of these few files are spread before the costly decoding.
    records = read_export_stream(spark, export_path, files_per_batch).repartition(spark.sparkContext.defaultParallelism)
    return enriched_aggregate(decode_results(records), athletes)


def stage_job_inputs(spark: SparkSession, bio: DataFrame, results: DataFrame, topic: Topic,
                     athletes_path: str, strict: bool = False) -> dict[str, int]:
    """First half of the stream job: store valid athletes, publish all results.

    The valid athletes are written once as the stream's static side, so no
    micro-batch re-reads the source. Counts are observed during the two
    writes: athletes read and kept, results read and messages published.
    """
    bio_counted, bio_obs = counting(bio, "bio_read")
    valid, valid_obs = counting(valid_athletes(bio_counted, strict), "bio_valid")
    valid.write.mode("overwrite").parquet(athletes_path)
    res_counted, res_obs = counting(results, "results_read")
    published = publish_results(res_counted, topic)
    return {"bio_read": int(bio_obs.get["rows"]), "bio_valid": int(valid_obs.get["rows"]),
            "results_read": int(res_obs.get["rows"]), "messages_published": published}


def results_stream_job(spark: SparkSession, bio: DataFrame, results: DataFrame, topic: Topic,
                       work_dir: str, max_per_batch: int = DEFAULT_MAX_PER_BATCH) -> DataFrame:
    """The whole stream job: stage the inputs, stream the topic, return the final snapshot.

    ``bio`` and ``results`` are the source reads (a partitioned database
    read, for example); ``work_dir`` holds the athletes, the history of
    snapshots and the checkpoint.
    """
    athletes_path = f"{work_dir}/athletes"
    stage_job_inputs(spark, bio, results, topic, athletes_path)
    stream = enrichment_stream(spark, topic, spark.read.parquet(athletes_path), max_per_batch)
    run_snapshots(stream, f"{work_dir}/history", f"{work_dir}/checkpoint")
    return sinks.read_latest(spark, f"{work_dir}/history").select(*OUTPUT)
