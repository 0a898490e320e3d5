"""Jobs over the athlete tables: athlete_bio, athlete_event_results, result_messages.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that write (topics, quarantines) write below the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.json import encode_json
from refinery.functions.numbers import lenient_number, strict_number
from refinery.functions.text import apply_text_function, clean_string_columns, python_clean
from refinery.operators.join import bounded_broadcast, join_fact_wins, join_prefixed
from refinery.operators.rows import drop_duplicate_rows
from refinery.plans.enrichment import (RESULT_COLUMNS, RESULT_SCHEMA, classify_records,
                                       decode_results, enriched_aggregate, valid_athletes)
from refinery.plans import sql_fragments as sqlf
from refinery.plans.tables import read_table
from refinery.sinks.tables import counting, observation
from refinery.sources.topic import Topic, as_text, publish, read_topic
from refinery.workspace import run_folder

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
MESSAGES = "result_messages"
RESULTS_TOPIC = "athlete_event_results"


def _measure_texts(bio: DataFrame) -> DataFrame:
    return (bio.select(F.col("height").alias("measure_text"))
            .unionByName(bio.select(F.col("weight").alias("measure_text")))
            .distinct())


def parse_measures_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct height/weight text with its lenient number."""
    texts = _measure_texts(read_table(spark, tables_dir, BIO))
    return texts.select("measure_text", lenient_number("measure_text").alias("value"))


def parse_measures_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct height/weight text with its strict finite number."""
    texts = _measure_texts(read_table(spark, tables_dir, BIO))
    return texts.select("measure_text", strict_number("measure_text").alias("value"))


def clean_text_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of athlete_bio cleaned; null becomes None."""
    return clean_string_columns(read_table(spark, tables_dir, BIO))


def clean_text_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of athlete_bio cleaned; null stays null."""
    return clean_string_columns(read_table(spark, tables_dir, BIO), null_as=None)


def clean_text_udf_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning rule applied value by value as a caller-supplied Python function."""
    return apply_text_function(read_table(spark, tables_dir, BIO), python_clean)


def dedup_bio_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct athlete_bio rows over all columns (descriptions are long: hashes shuffle first)."""
    return drop_duplicate_rows(read_table(spark, tables_dir, BIO), hash_first=True)


def dedup_results_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct athlete_event_results rows over all columns."""
    return drop_duplicate_rows(read_table(spark, tables_dir, RESULTS))


def join_bio_results_prefixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio joined with results by athlete_id, both country codes kept under prefixes."""
    bio = read_table(spark, tables_dir, BIO).select(
        "athlete_id", "sex", "height", "weight", "country_noc")
    results = read_table(spark, tables_dir, RESULTS).select(
        "athlete_id", "edition", "sport", "event", "result_id", "pos", "medal", "country_noc")
    joined = join_prefixed(results, bio, "athlete_id", fact_prefix="event_", dim_prefix="bio_")
    return joined.select("athlete_id", "sex", "height", "weight", "bio_country_noc", "edition",
                         "sport", "event", "result_id", "pos", "medal", "event_country_noc")


def join_fact_country_survives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results joined with bio by athlete_id; the result row's country_noc survives."""
    bio = read_table(spark, tables_dir, BIO).select(
        "athlete_id", "sex", "height", "weight", "country_noc")
    results = read_table(spark, tables_dir, RESULTS)
    joined = join_fact_wins(results, bio, "athlete_id")
    return joined.select(*results.columns, "sex", "height", "weight")


def results_without_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows the inner join loses: null_id and no_bio, with rows and athletes."""
    results = read_table(spark, tables_dir, RESULTS).select("athlete_id")
    bio_ids = bounded_broadcast(read_table(spark, tables_dir, BIO).select("athlete_id").distinct())
    null_id = results.where(F.col("athlete_id").isNull()).withColumn("reason", F.lit("null_id"))
    orphan = (results.where(F.col("athlete_id").isNotNull())
              .join(bio_ids, "athlete_id", "left_anti").withColumn("reason", F.lit("no_bio")))
    lost = null_id.unionByName(orphan)
    return lost.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("athlete_id").cast("long").alias("athletes"))


def bio_valid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose height and weight both parse leniently (NaN passes)."""
    return valid_athletes(read_table(spark, tables_dir, BIO), strict=False)


def bio_valid_measures_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose height and weight are both finite plain decimals."""
    return valid_athletes(read_table(spark, tables_dir, BIO), strict=True)


def results_enriched_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results table joined with valid athletes, rounded means per result group."""
    bio = valid_athletes(read_table(spark, tables_dir, BIO))
    return enriched_aggregate(read_table(spark, tables_dir, RESULTS), bio)


def batch_enriched_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment aggregate over the whole topic read once as a table."""
    bio = valid_athletes(read_table(spark, tables_dir, BIO))
    return enriched_aggregate(decode_results(read_table(spark, tables_dir, MESSAGES)), bio)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded with the result schema, with partition and offset."""
    return decode_results(read_table(spark, tables_dir, MESSAGES), keep=("partition", "offset"))


def decode_messages_quarantine(spark: SparkSession, tables_dir: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Messages classified valid/quarantine; the quarantine is written with raw text.

    The valid and quarantined counts are gathered while the quarantine is
    written and printed as the job's report.
    """
    classified = classify_records(read_table(spark, tables_dir, MESSAGES))
    path = quarantine_path or run_folder(spark, "quarantine")
    obs = observation("message_status")
    observed = classified.observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("status") == "valid", 1).otherwise(0)).alias("valid"))
    (observed.where(F.col("status") == "quarantine").select("partition", "offset", "raw")
        .write.mode("overwrite").parquet(path))
    total, valid = int(obs.get["rows"]), int(obs.get["valid"] or 0)
    print(f"messages: {total}, valid: {valid}, quarantined: {total - valid}")
    return classified.select("partition", "offset", "status", "raw", "athlete_id")


def _results_message_value(df: DataFrame, keep_nulls: bool) -> DataFrame:
    return df.select(F.lit(None).cast("string").alias("key"),
                     encode_json(df.columns, keep_nulls).alias("value"))


def encode_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result row as a null key and compact JSON text, null fields left out."""
    return _results_message_value(read_table(spark, tables_dir, RESULTS), keep_nulls=False)


def encode_results_json_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result row as compact JSON text keeping null fields as JSON null."""
    return _results_message_value(read_table(spark, tables_dir, RESULTS), keep_nulls=True)


def json_roundtrip_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows encoded to JSON and decoded back with the fixed schema."""
    results = read_table(spark, tables_dir, RESULTS)
    encoded = results.select(encode_json(results.columns).alias("value"))
    decoded = encoded.select(F.from_json("value", RESULT_SCHEMA).alias("r")).select("r.*")
    return decoded.withColumns({"result_id": F.col("result_id").cast("long"),
                                "athlete_id": F.col("athlete_id").cast("long")})


def results_messages(results: DataFrame, published_at: dt.datetime) -> DataFrame:
    """Result rows as messages: null key, JSON value with the publish time appended."""
    utc = published_at.astimezone(dt.timezone.utc)
    stamp = utc.strftime("%Y-%m-%dT%H:%M:%S.") + f"{utc.microsecond // 1000:03d}Z"
    cols = [c for c in RESULT_COLUMNS if c in results.columns]
    value = encode_json([*cols, F.lit(stamp).alias("timestamp")])
    return results.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish_results(results: DataFrame, topic: Topic, published_at: dt.datetime | None = None) -> int:
    """Publish every result row to ``topic``; returns the messages written."""
    when = published_at or dt.datetime.now(dt.timezone.utc)
    messages, obs = counting(results_messages(results, when), "published")
    publish(messages, topic)
    return int(obs.get["rows"])


def publish_results_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all result rows to a files topic and return the topic's records as text."""
    topic = Topic(RESULTS_TOPIC, "files", run_folder(spark, "topic"))
    publish_results(read_table(spark, tables_dir, RESULTS), topic)
    return as_text(read_topic(spark, topic))


# Reference SQL (DuckDB, tables registered under their names) that tests compare the jobs with.

_BIO_TEXT = ["name", "sex", "born", "height", "weight", "country", "country_noc", "description",
             "special_notes"]

PARSE_MEASURES_LENIENT_SQL = (
    f"SELECT measure_text, {sqlf.lenient('measure_text')} AS value FROM "
    "(SELECT height AS measure_text FROM athlete_bio UNION SELECT weight FROM athlete_bio)")

PARSE_MEASURES_STRICT_SQL = (
    f"SELECT measure_text, {sqlf.strict('measure_text')} AS value FROM "
    "(SELECT height AS measure_text FROM athlete_bio UNION SELECT weight FROM athlete_bio)")

CLEAN_TEXT_ALL_COLUMNS_SQL = (
    "SELECT athlete_id, " + ", ".join(f"{sqlf.cleaned(c)} AS {c}" for c in _BIO_TEXT)
    + " FROM athlete_bio")

CLEAN_TEXT_NULL_SAFE_SQL = (
    "SELECT athlete_id, " + ", ".join(f"{sqlf.cleaned(c, None)} AS {c}" for c in _BIO_TEXT)
    + " FROM athlete_bio")

DEDUP_BIO_ROWS_SQL = "SELECT DISTINCT * FROM athlete_bio"

DEDUP_RESULTS_ROWS_SQL = "SELECT DISTINCT * FROM athlete_event_results"

JOIN_BIO_RESULTS_PREFIXED_SQL = (
    "SELECT r.athlete_id, b.sex, b.height, b.weight, b.country_noc AS bio_country_noc, r.edition, "
    "r.sport, r.event, r.result_id, r.pos, r.medal, r.country_noc AS event_country_noc "
    "FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id")

JOIN_FACT_COUNTRY_SURVIVES_SQL = (
    "SELECT r.*, b.sex, b.height, b.weight "
    "FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id")

RESULTS_WITHOUT_BIO_SQL = (
    "SELECT 'null_id' AS reason, count(*) AS rows, 0::BIGINT AS athletes "
    "FROM athlete_event_results WHERE athlete_id IS NULL HAVING count(*) > 0 "
    "UNION ALL SELECT 'no_bio', count(*), count(DISTINCT athlete_id) FROM athlete_event_results "
    "WHERE athlete_id IS NOT NULL AND athlete_id NOT IN (SELECT athlete_id FROM athlete_bio) "
    "HAVING count(*) > 0")


def _valid_bio_sql(strict: bool) -> str:
    parse = sqlf.strict if strict else sqlf.lenient
    return (
        "SELECT * FROM (SELECT athlete_id, name, sex, born, "
        f"{parse('height')} AS height, {parse('weight')} AS weight, country, country_noc, "
        "description, special_notes FROM athlete_bio) WHERE height IS NOT NULL AND weight IS NOT NULL")


BIO_VALID_MEASURES_SQL = _valid_bio_sql(False)

BIO_VALID_MEASURES_STRICT_SQL = _valid_bio_sql(True)


def _enriched_sql(results: str, strict: bool = False) -> str:
    return (
        f"WITH a AS ({_valid_bio_sql(strict)}), r AS ({results}) "
        "SELECT r.sport, r.medal, a.sex, r.country_noc, "
        f"{sqlf.mean('a.height', 1)} AS avg_height, {sqlf.mean('a.weight', 1)} AS avg_weight "
        "FROM r JOIN a ON r.athlete_id = a.athlete_id GROUP BY r.sport, r.medal, a.sex, r.country_noc")


DECODED_MESSAGES_SQL = (
    "SELECT \"partition\", \"offset\", " + ", ".join(
        (sqlf.json_int("t", f.name) if f.dataType.simpleString() == "int" else sqlf.json_str("t", f.name))
        + f" AS {f.name}" for f in RESULT_SCHEMA.fields)
    + f" FROM (SELECT m.partition, m.offset, {sqlf.object_or_null('decode(m.value)')} AS t "
    "FROM result_messages m) WHERE t IS NOT NULL")

DECODE_MESSAGES_SQL = (
    f"SELECT m.partition, m.offset, {', '.join('d.' + c for c in RESULT_COLUMNS)} "
    f"FROM result_messages m LEFT JOIN ({DECODED_MESSAGES_SQL}) d "
    "ON m.partition = d.partition AND m.offset = d.offset")

DECODE_MESSAGES_QUARANTINE_SQL = (
    "SELECT m.partition, m.offset, CASE WHEN d.offset IS NULL THEN 'quarantine' ELSE 'valid' END AS status, "
    "CASE WHEN d.offset IS NULL THEN decode(m.value) END AS raw, d.athlete_id "
    f"FROM result_messages m LEFT JOIN ({DECODED_MESSAGES_SQL}) d "
    "ON m.partition = d.partition AND m.offset = d.offset")

RESULTS_ENRICHED_AGG_SQL = _enriched_sql("SELECT * FROM athlete_event_results")

BATCH_ENRICHED_AGG_SQL = _enriched_sql(DECODED_MESSAGES_SQL)

STRICT_ENRICHED_AGG_SQL = _enriched_sql(DECODED_MESSAGES_SQL, strict=True)

JSON_ROUNDTRIP_RESULTS_SQL = "SELECT * FROM athlete_event_results"
