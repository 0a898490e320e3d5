"""Message topics: Kafka, or a folder of record files with the same layout.

A ``Topic`` names where messages live. With ``kind="kafka"`` the caller's
options (bootstrap servers, security settings, ...) go straight to Spark's
Kafka source and sink. With ``kind="files"`` the topic is a folder of Parquet
files whose rows have Kafka's record layout (key, value, topic, partition,
offset, timestamp, timestampType); it stands in for a broker where none is
available and is also how an exported topic is replayed.

Publishing is one distributed write: every task sends its own rows and the
job ends only when all are acknowledged (Kafka) or committed (files).
Streaming reads start from the earliest record and cap the records of each
micro-batch: by ``maxOffsetsPerTrigger`` for Kafka, and for files by as many
files as hold at most that many records, since no file of a topic has more
than ``Topic.records_per_file``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

DEFAULT_MAX_PER_BATCH = 50000  # messages one micro-batch may take
DEFAULT_PER_FILE = 5000  # ten files fill a micro-batch, so that ten tasks decode it


@dataclass(frozen=True)
class Topic:
    """A topic: ``name`` plus either Kafka ``options`` or a files ``path``.

    ``records_per_file`` is the most records that a file of a files topic
    holds; it is also the smallest cap that a micro-batch can have.
    """

    name: str
    kind: str = "files"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    records_per_file: int = DEFAULT_PER_FILE

    def __post_init__(self):
        if self.kind not in ("kafka", "files"):
            raise ValueError(f"unknown topic kind {self.kind!r}")
        if self.kind == "files" and not self.path:
            raise ValueError("a files topic needs a path")
        if self.records_per_file < 1:
            raise ValueError("records_per_file must be at least 1")


def kafka_read_options(topic: Topic, max_per_batch: int | None = DEFAULT_MAX_PER_BATCH,
                       starting: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for ``topic``."""
    opts = dict(topic.options)
    opts.update({"subscribe": topic.name, "startingOffsets": starting})
    if max_per_batch:
        opts["maxOffsetsPerTrigger"] = str(max_per_batch)
    return opts


def as_records(df: DataFrame, topic: Topic, partitions: int = 4, first_offset: int = 0,
               batch_id: int | None = None) -> DataFrame:
    """Give key/value rows the record layout of a files topic.

    The record's partition is the writing task's partition (mod ``partitions``)
    and its offset ``first_offset`` plus the row's unique position in the
    write, so no two records share (partition, offset). With ``batch_id``,
    every task has a partition of its own, and offsets follow from the batch
    id and the place in the task.
    """
    partition, offset = F.spark_partition_id() % F.lit(partitions), F.monotonically_increasing_id() + F.lit(first_offset)
    if batch_id is not None:
        # The lower 33 bits of a row's unique id are its place in the task.
        partition = F.spark_partition_id()
        offset = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(batch_id << 33)
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        partition.cast("int").alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    """One past the highest offset already in a files topic (0 for a new topic)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(topic.path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        return 0
    top = spark.read.schema(RECORD_SCHEMA).parquet(topic.path).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def publish(df: DataFrame, topic: Topic, batch_id: int | None = None) -> None:
    """Send every row of ``df`` (columns key, value) to ``topic`` as one message.

    A stream that publishes its micro-batches passes their ``batch_id``: then
    the offsets in a files topic follow from it, without a look at what the
    topic holds. Such a topic takes messages of that stream only.
    """
    if topic.kind == "kafka":
        (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
           .write.format("kafka").options(**topic.options)
           .option("topic", topic.name).save())
        return
    first = _next_offset(df.sparkSession, topic) if batch_id is None else 0
    append_records(as_records(df, topic, first_offset=first, batch_id=batch_id), topic)


def append_records(records: DataFrame, topic: Topic) -> None:
    """Add records that already have the record layout to a files topic."""
    (records.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields])
        .write.mode("append").option("maxRecordsPerFile", str(topic.records_per_file))
        .parquet(topic.path))


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record of the topic, read once as a table."""
    if topic.kind == "kafka":
        return (spark.read.format("kafka")
                .options(**kafka_read_options(topic, None))
                .option("endingOffsets", "latest").load())
    return spark.read.schema(RECORD_SCHEMA).parquet(topic.path)


def read_topic_stream(spark: SparkSession, topic: Topic,
                      max_per_batch: int = DEFAULT_MAX_PER_BATCH) -> DataFrame:
    """The topic as a stream from its earliest record, at most ``max_per_batch`` records per micro-batch.

    A files topic can't be read in smaller steps than its files, so a cap
    below ``topic.records_per_file`` raises an error.
    """
    if topic.kind == "kafka":
        return (spark.readStream.format("kafka")
                .options(**kafka_read_options(topic, max_per_batch)).load())
    if max_per_batch < topic.records_per_file:
        raise ValueError(f"files of topic {topic.name!r} hold up to {topic.records_per_file} records, more than the "
                         f"{max_per_batch} that a micro-batch may take; publish it with fewer records_per_file")
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxFilesPerTrigger", str(max_per_batch // topic.records_per_file))
            .parquet(topic.path))


def as_text(records: DataFrame) -> DataFrame:
    """Key and value of each record as text."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


# Layout of a topic exported to files for replay: the value as UTF-8 text and the record time.
EXPORT_SCHEMA = StructType([
    StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
])


def export_records(records: DataFrame, path: str, max_records_per_file: int) -> None:
    """Write topic records as replay files of (value text, record time)."""
    (records.select(F.col("value").cast("string").alias("value"), "timestamp")
        .write.mode("append").option("maxRecordsPerFile", str(max_records_per_file))
        .parquet(path))


def read_export_stream(spark: SparkSession, path: str, files_per_batch: int = 2) -> DataFrame:
    """Replay files as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(EXPORT_SCHEMA)
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(path))
