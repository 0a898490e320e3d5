"""Replay-safe micro-batch sinks for streaming aggregates.

A micro-batch may run again after a failure with the same ``batch_id``; every
sink here makes that harmless:

* ``history`` writes the batch's rows to ``{path}/batch_id=N``, replacing
  that folder, so the table holds one snapshot per batch id, never two;
* ``fan_out`` sends the batch to an output topic (one JSON message per row,
  the batch id inside the message so consumers can drop a redelivery, offsets
  derived from it so that no batch has to look at the topic) and to
  the history table, computing the batch once (persisted) for both; a
  failing sink fails the query instead of being skipped;
* ``upsert`` merges the changed groups into a keyed table by writing only
  them, as ``{path}/changes/batch_id=N``; every ``compact_every`` batches it
  also writes the whole table as ``{path}/base/batch_id=N``. The table is the
  last written row of each key (null matching null) over the newest base and
  the changes after it, so a batch costs its changed rows, not a table copy;
* ``batch_sizes`` records how many rows each micro-batch took (batches that took none
  leave an empty folder).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refinery.functions.json import encode_json
from refinery.sinks.tables import finished_folders
from refinery.sources import jdbc
from refinery.sources.topic import Topic, publish

BatchFn = Callable[[DataFrame, int], None]


def history(path: str) -> BatchFn:
    """Sink writing each batch to its own ``batch_id`` folder (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All snapshots with their ``batch_id``."""
    df = spark.read.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def latest(history_df: DataFrame, version_column: str = "batch_id") -> DataFrame:
    """Rows of the highest batch id (or version) only."""
    top = history_df.agg(F.max(version_column).alias(version_column))
    return history_df.join(top, version_column)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished snapshot with its ``batch_id``; no other snapshot is read."""
    finished = _batch_folders(spark, path)
    if not finished:
        raise FileNotFoundError(f"no finished snapshot under {path}")
    return (spark.read.parquet(f"{path}/batch_id={finished[-1]}")
            .withColumn("batch_id", F.lit(finished[-1]).cast("long")))


def database(options: Mapping[str, str], table: str, columns: Sequence[str]) -> BatchFn:
    """Sink writing each batch with its ``batch_id`` to a database table (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select(F.lit(batch_id).cast("long").alias("batch_id"), *columns)
        jdbc.replace_batch(tagged, options, table, batch_id)

    return write


def fan_out(topic: Topic, store: str | BatchFn, columns: Sequence[str]) -> BatchFn:
    """Sink sending each batch to ``topic`` as JSON and to ``store``.

    ``store`` is another sink, or the path of a history table.
    """
    store = history(store) if isinstance(store, str) else store

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            messages = tagged.select(F.lit(None).cast("string").alias("key"),
                                     encode_json(["batch_id", *columns]).alias("value"))
            publish(messages, topic, batch_id)
            store(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def _batch_folders(spark: SparkSession, path: str) -> list[int]:
    return finished_folders(spark, path, "batch_id")


DEFAULT_COMPACT_EVERY = 16  # batches between two full writes of an upserted table


def _changed(batch: DataFrame, table: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` that are new in ``table`` or differ from it in ``values``."""
    known = table.select(*[F.col(c).alias(f"_{c}") for c in (*keys, *values)], F.lit(True).alias("_held"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    same = F.coalesce("_held", F.lit(False))
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_{v}"))
    return batch.join(known, same_key, "left").where(~same).select(*batch.columns)


def upsert(path: str, keys: Sequence[str], compact_every: int = DEFAULT_COMPACT_EVERY,
           values: Sequence[str] = (), version: Sequence[str] = ()) -> BatchFn:
    """Sink merging each batch into the keyed table at ``path`` (null key matches null).

    With ``version``, the row of a key with the greatest values in these columns
    stays, however late it arrives; otherwise that of the last batch does.

    With ``values``, a row that equals the table's in these columns is left as
    it is, other columns (a time of change, for example) included.
    The batch's rows are written as they are; a replay of the batch replaces
    its folder with the same rows. Every ``compact_every``-th batch then also
    writes the merged table as a new base, so a reader never has to combine
    more than ``compact_every`` batches of changes with one base.
    """
    if compact_every < 1:
        raise ValueError("compact_every must be at least 1")

    def write(batch: DataFrame, batch_id: int) -> None:
        if "batch_id" in batch.columns:
            raise ValueError("upserted rows must not have a batch_id column")
        if values and any(b < batch_id for b in _batch_folders(batch.sparkSession, f"{path}/changes")):
            batch = _changed(batch, read_upserted(batch.sparkSession, path, keys, batch_id - 1, version), keys, values)
        batch.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            merged = read_upserted(batch.sparkSession, path, keys, batch_id, version)
            merged.write.mode("overwrite").parquet(f"{path}/base/batch_id={batch_id}")

    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str],
                  through: int | None = None, version: Sequence[str] = ()) -> DataFrame:
    """The upserted table: per key the row of the latest batch up to ``through``.

    Pass the ``version`` columns that the table was written with.

    Reads the newest base written before ``through`` (or any, when
    ``through`` is None) and only the change folders after it, then keeps
    each key's latest row with one window over the keys.
    """
    bases = [b for b in _batch_folders(spark, f"{path}/base") if through is None or b < through]
    changes = [c for c in _batch_folders(spark, f"{path}/changes")
               if (not bases or c > bases[-1]) and (through is None or c <= through)]
    if not bases and not changes:
        raise FileNotFoundError(f"no upserted rows under {path}")
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{path}/base/batch_id={bases[-1]}")
                     .withColumn("batch_id", F.lit(bases[-1]).cast("long")))
    if changes:
        ch = (spark.read.option("basePath", f"{path}/changes")
              .parquet(*[f"{path}/changes/batch_id={c}" for c in changes]))
        parts.append(ch.withColumn("batch_id", F.col("batch_id").cast("long")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in (*version, "batch_id")])
    return (rows.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank", "batch_id"))


def batch_sizes(path: str) -> BatchFn:
    """Sink recording (batch_id, rows) of every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.groupBy().agg(F.count(F.lit(1)).alias("messages"))
                   .where(F.col("messages") > 0))
        counted.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write
