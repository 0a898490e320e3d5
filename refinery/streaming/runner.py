"""Starting streaming queries with a durable checkpoint and running them to the end."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started within this block shuffle to one partition for each core, or fewer if the session says so.

    A query takes over the setting when it starts and keeps it. A micro-batch is
    small, but every partition costs it a task, a state file and an output file.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), max(1, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", name: str | None = None,
          available_now: bool = True, processing_time: str | None = None,
          path: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start ``df`` with ``checkpoint``; ``sink`` makes it a ``foreachBatch`` query.

    ``available_now`` processes everything present and stops (jobs and
    tests); otherwise ``processing_time`` sets the trigger interval and the
    query runs until stopped. Without ``sink`` the rows go to a file sink at
    ``path``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    with few_partitions(df.sparkSession):
        if sink is not None:
            return w.foreachBatch(sink).start()
        return w.format(fmt).start(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query stops; its failure is raised here."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def run_together(*queries: StreamingQuery) -> None:
    """Wait until all of the ``queries`` have stopped; if one fails, the others are stopped and its failure is raised."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def start_console(df: DataFrame, checkpoint: str, output_mode: str = "complete",
                  processing_time: str | None = None, rows: int = 20) -> StreamingQuery:
    """Show every micro-batch's result on the console, for a person watching a live stream."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .option("numRows", str(rows)).option("truncate", "false").format("console"))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def reopen_last_batch(spark: SparkSession, checkpoint: str, copy: str) -> int:
    """Copy a checkpoint to ``copy`` as it was before the last micro-batch was recorded as done.

    A query started from the copy processes that batch again, as after a crash
    between writing and recording it. Returns its batch id.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(checkpoint), hadoop.Path(copy)
    fs = source.getFileSystem(conf)
    commits = hadoop.Path(source, "commits")
    done = [int(f.getPath().getName()) for f in fs.listStatus(commits) if f.getPath().getName().isdigit()]
    if not done:
        raise ValueError(f"no finished micro-batch in {checkpoint}")
    paths = [f.getPath() for f in fs.listStatus(source) if f.getPath().getName() != "commits"]
    fs.mkdirs(hadoop.Path(target, "commits"))
    for path in [*paths, *(hadoop.Path(commits, str(i)) for i in done if i != max(done))]:
        folder = hadoop.Path(target, "commits") if path.getParent().getName() == "commits" else target
        hadoop.FileUtil.copy(fs, path, target.getFileSystem(conf), folder, False, conf)
    return max(done)
