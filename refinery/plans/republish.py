"""Publishing exactly those result rows that never reached their topic.

A publisher that only reports failed sends leaves holes in the topic. They are
found by comparing the table with everything that the topic holds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.functions.json import decode_json, is_json_object, message_value_text
from refinery.plans.athletes import results_messages
from refinery.plans.enrichment import RESULT_COLUMNS
from refinery.sinks.tables import counting, write_counted
from refinery.sources.topic import Topic, publish, read_topic


@dataclass(frozen=True)
class RepublishReport:
    checked: int
    published: int


def decode_rows(messages: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``schema`` from the messages that are complete JSON objects; the others give no row."""
    text = message_value_text("value")
    return messages.where(is_json_object(text)).select(decode_json(text, schema).alias("_m")).select("_m.*")


def missing_rows(results: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct rows of ``results`` that no message equals in every column; null equals null.

    Rows and decoded messages are grouped together, so repeated ones collapse
    before the only shuffle, and no join meets a hot key.
    """
    sent = decode_rows(messages, results.schema).withColumn("_sent", F.lit(True))
    return (results.withColumn("_sent", F.lit(False)).unionByName(sent)
            .groupBy(*results.columns).agg(F.max("_sent").alias("_sent")).where("NOT _sent").drop("_sent"))


def republish_missing(spark: SparkSession, results: DataFrame, topic: Topic, outbox: str,
                      published_at: dt.datetime | None = None) -> RepublishReport:
    """Send one message for each distinct row of ``results`` that ``topic`` lacks.

    The messages are first written to ``outbox``, so a task that is repeated while
    the topic grows sends the same ones. A failed send fails the job. What it sent
    until then is found by the next run, which publishes only the rest.
    """
    rows, checked = counting(results.select(*RESULT_COLUMNS), "results_checked")
    when = published_at or dt.datetime.now(dt.timezone.utc)
    found = write_counted(results_messages(missing_rows(rows, read_topic(spark, topic)), when), outbox)
    if found:
        publish(spark.read.parquet(outbox), topic)
    report = RepublishReport(int(checked.get["rows"]), found)
    print(f"results: {report.checked} rows checked, {report.published} published")
    return report
