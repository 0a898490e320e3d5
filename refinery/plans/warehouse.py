"""The same operators over the warehouse tables (region, nation, customer, part,
orders, lineitem, events, documents).

Fact = lineitem or orders, dimension = part or customer, stream = events,
free text = documents. Each job takes the session and the folder holding the
tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from refinery.functions.json import decode_json, encode_json
from refinery.functions.numbers import lenient_number, strict_number
from refinery.functions.text import clean_string_columns, clean_text
from refinery.operators.aggregate import exact_means, joined_means
from refinery.operators.join import join_fact_wins, join_prefixed
from refinery.operators.rows import drop_duplicate_rows, keep_present, stamp
from refinery.plans import sql_fragments as sqlf
from refinery.plans.medallion import GoldSpec, gold_frame
from refinery.plans.tables import read_table
from refinery.sinks.tables import counting, write_counted
from refinery.sources.topic import Topic, as_text, publish, read_topic
from refinery.workspace import run_folder

# Run time used when the caller gives none: midnight of 2024-12-20, wall clock.
DEFAULT_RUN_TS = dt.datetime(2024, 12, 20, 0, 0, 0)


def lineitem_part_spec(digits: int | None) -> GoldSpec:
    """Gold spec: line items joined to parts, means of part size and price."""
    return GoldSpec(
        name="lineitem_part",
        fact="lineitem",
        dim="part",
        fact_key="l_partkey",
        dim_key="p_partkey",
        fact_groups=("l_returnflag", "l_linestatus"),
        dim_groups={"p_brand": "p_brand", "p_type": "p_type"},
        measures={"avg_size": "p_size", "avg_price": "p_retailprice"},
        time_column=None,
        digits=digits,
    )


def gold_avg_lineitem_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of part size and price per return flag, line status, brand and type (1 decimal)."""
    return gold_frame(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"),
                      lineitem_part_spec(1), None)


def lineitem_part_avg_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same means, not rounded."""
    return gold_frame(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"),
                      lineitem_part_spec(None), None)


def clean_documents_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document text cleaned with the character rule (null becomes None)."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", clean_text("text").alias("text"))


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (text, lang, source) once; texts are long, so only row hashes shuffle first."""
    return drop_duplicate_rows(read_table(spark, tables_dir, "documents"), ["text", "lang", "source"],
                               hash_first=True)


def documents_stage_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the de-duplicated documents; rows in and out counted during the write."""
    docs, obs_in = counting(read_table(spark, tables_dir, "documents"), "documents_in")
    rows_out = write_counted(drop_duplicate_rows(docs, ["text", "lang", "source"]),
                             target or run_folder(spark, "documents_silver"))
    rows_in = int(obs_in.get["rows"])
    schema = StructType([StructField("rows_in", LongType()), StructField("rows_out", LongType())])
    return spark.createDataFrame([(rows_in, rows_out)], schema)


def nation_run_timestamp(spark: SparkSession, tables_dir: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every nation row with one literal run time (timestamp without time zone)."""
    nation = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    return stamp(nation, "run_ts", run_ts, ntz=True)


def encode_region_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region row as a null key and compact JSON value."""
    region = read_table(spark, tables_dir, "region")
    return region.select(F.lit(None).cast("string").alias("key"),
                         encode_json(["r_regionkey", "r_name"]).alias("value"))


def publish_nation_topic(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish every nation row as one JSON message, then read the topic back."""
    topic = topic or Topic("nation", "files", run_folder(spark, "topic"))
    nation = read_table(spark, tables_dir, "nation")
    publish(nation.select(F.lit(None).cast("string").alias("key"),
                          encode_json(["n_nationkey", "n_name"]).alias("value")), topic)
    return as_text(read_topic(spark, topic))


def customer_clean_all_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of customer cleaned; other columns unchanged."""
    return clean_string_columns(read_table(spark, tables_dir, "customer"))


def orders_customer_prefixed_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to customers; each side's country under a prefix, the key once."""
    orders = read_table(spark, tables_dir, "orders").select(
        "o_orderkey", "o_custkey", F.col("o_orderpriority").alias("country"))
    customer = read_table(spark, tables_dir, "customer").select(
        "c_custkey", F.col("c_nationkey").alias("country"))
    joined = join_prefixed(orders, customer, "o_custkey", fact_prefix="event_", dim_prefix="bio_",
                           dim_key="c_custkey", key_as="entity_id")
    return joined.select("o_orderkey", "entity_id", "bio_country", "event_country")


def events_decode_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer field k of each event's JSON properties."""
    events = read_table(spark, tables_dir, "events")
    schema = StructType([StructField("k", IntegerType())])
    return events.select("event_id", decode_json("props", schema).getField("k").alias("k"))


def events_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows encoded as JSON and decoded back with the fixed schema."""
    events = read_table(spark, tables_dir, "events").select("event_id", "user_id", "event_type")
    schema = StructType([StructField("event_id", LongType()), StructField("user_id", LongType()),
                         StructField("event_type", StringType())])
    encoded = events.select(encode_json(events.columns).alias("value"))
    return encoded.select(decode_json("value", schema).alias("e")).select("e.*")


def orders_customer_using_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to customers by key name; the order's country survives."""
    orders = read_table(spark, tables_dir, "orders").select(
        F.col("o_custkey").alias("entity_id"), "o_orderkey", F.col("o_orderpriority").alias("country"))
    customer = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").alias("entity_id"), F.col("c_nationkey").cast("string").alias("country"),
        "c_mktsegment")
    return join_fact_wins(orders, customer, "entity_id").select(
        "entity_id", "o_orderkey", "country", "c_mktsegment")


def encode_keyed_json(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` next to the compact JSON of ``columns``; null fields are left out."""
    return df.select(key, encode_json(columns).alias("value"))


def pairs_on_nullable_key(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(o_orderkey, c_custkey) of every order and customer with equal non-null ``k``."""
    return (orders.select("o_orderkey", "k").join(customers.select("c_custkey", "k"), "k")
            .select("o_orderkey", "c_custkey"))


def orders_by_nullable_priority(orders: DataFrame) -> DataFrame:
    """Rows and exact mean price (1 decimal) per (p, o_orderstatus), nulls grouping together.

    The mean counts only rows whose status is set and not ``P``.
    """
    price = F.when(F.col("o_orderstatus").isNotNull() & (F.col("o_orderstatus") != "P"),
                   F.col("o_totalprice"))
    return exact_means(orders, ["p", "o_orderstatus"], {"a": price}, digits=1,
                       extra={"n": F.count(F.lit(1))}).select("p", "o_orderstatus", "n", "a")


def clean_both_policies(docs: DataFrame, column: str = "source") -> DataFrame:
    """``column`` cleaned with null as ``None`` and with null kept, per document."""
    return docs.select("doc_id", clean_text(column).alias("clean_compat"),
                       clean_text(column, null_as=None).alias("clean_null_safe"))


def lenient_reading(df: DataFrame, text: str = "t") -> DataFrame:
    """Per row: ``is_nan`` when the lenient number is NaN, ``v`` the number otherwise."""
    n = lenient_number(text)
    return df.select("event_id", F.coalesce(F.isnan(n), F.lit(False)).alias("is_nan"),
                     F.when(~F.isnan(n), n).alias("v"))


def rows_with_valid_measures(df: DataFrame, text: str = "t", other: str = "w") -> DataFrame:
    """Rows whose strict number of ``text`` and whose ``other`` are both set and not NaN."""
    parsed = df.select("event_id", strict_number(text).alias("v"), F.col(other).alias("w"))
    return keep_present(parsed, ["v", "w"])


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per event_type (null its own group); batch or streaming ``events``."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))


def events_customer_means(events: DataFrame, customer: DataFrame) -> DataFrame:
    """Exact means (1 decimal) of event value and customer balance per type, segment, nation.

    Each event pairs with every customer whose c_custkey equals its user_id;
    ``events`` may be a stream, ``customer`` is the static side.
    """
    e = events.select("user_id", "event_type", F.col("value").alias("_value"))
    c = customer.select("c_custkey", "c_mktsegment", "c_nationkey", F.col("c_acctbal").alias("_bal"))
    return joined_means(e, c, "user_id", "c_custkey", ["event_type", "c_mktsegment", "c_nationkey"],
                        {"avg_value": "_value", "avg_bal": "_bal"}, digits=1)


# Reference SQL (DuckDB, tables registered under their names) that tests compare the jobs with.

def _lineitem_part_sql(digits: int | None) -> str:
    return (
        "SELECT l_returnflag, l_linestatus, p_brand, p_type, "
        f"{sqlf.mean('p_size::DOUBLE', digits)} AS avg_size, "
        f"{sqlf.mean('p_retailprice', digits)} AS avg_price "
        "FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY ALL")


GOLD_AVG_LINEITEM_PART_SQL = _lineitem_part_sql(1)

LINEITEM_PART_AVG_UNROUNDED_SQL = _lineitem_part_sql(None)

CLEAN_DOCUMENTS_TEXT_SQL = f"SELECT doc_id, {sqlf.cleaned('text')} AS text FROM documents"

DEDUP_DOCUMENTS_SQL = "SELECT DISTINCT text, lang, source FROM documents"

DOCUMENTS_STAGE_COUNTS_SQL = (
    "SELECT count(*) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT text, lang, source "
    "FROM documents)) AS rows_out FROM documents")

NATION_RUN_TIMESTAMP_SQL = (
    "SELECT n_nationkey, n_name, TIMESTAMP '2024-12-20 00:00:00' AS run_ts FROM nation")

ENCODE_REGION_JSON_SQL = (
    "SELECT NULL::VARCHAR AS key, '{\"r_regionkey\":' || r_regionkey || ',\"r_name\":' "
    "|| to_json(r_name) || '}' AS value FROM region")

PUBLISH_NATION_TOPIC_SQL = (
    "SELECT NULL::VARCHAR AS key, '{\"n_nationkey\":' || n_nationkey || ',\"n_name\":' "
    "|| to_json(n_name) || '}' AS value FROM nation")

CUSTOMER_CLEAN_ALL_STRINGS_SQL = (
    f"SELECT c_custkey, {sqlf.cleaned('c_name')} AS c_name, c_nationkey, c_acctbal, "
    f"{sqlf.cleaned('c_mktsegment')} AS c_mktsegment FROM customer")

ORDERS_CUSTOMER_PREFIXED_JOIN_SQL = (
    "SELECT o_orderkey, o_custkey AS entity_id, c_nationkey AS bio_country, "
    "o_orderpriority AS event_country FROM orders JOIN customer ON o_custkey = c_custkey")

ORDERS_CUSTOMER_USING_DROP_SQL = (
    "SELECT o_custkey AS entity_id, o_orderkey, o_orderpriority AS country, c_mktsegment "
    "FROM orders JOIN customer ON o_custkey = c_custkey")

EVENTS_DECODE_PROPS_SQL = (
    f"SELECT event_id, {sqlf.json_int('t', 'k')} AS k "
    f"FROM (SELECT event_id, {sqlf.object_or_null('props')} AS t FROM events)")

EVENTS_JSON_ROUNDTRIP_SQL = "SELECT event_id, user_id, event_type FROM events"

EVENTS_CUSTOMER_MEANS_SQL = (
    "SELECT event_type, c_mktsegment, c_nationkey, "
    f"{sqlf.mean('value', 1)} AS avg_value, {sqlf.mean('c_acctbal', 1)} AS avg_bal "
    "FROM events JOIN customer ON user_id = c_custkey GROUP BY ALL")

EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS n FROM events GROUP BY ALL"
