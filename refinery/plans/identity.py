"""Who is who in the athlete tables: one row per athlete, missing ids of results, careers.

Repeated athlete rows are merged by majority, so that a join with results no
longer multiplies them. Result rows without an athlete id are looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import string_columns
from refinery.operators.join import bounded_broadcast
from refinery.plans.tables import read_table
from refinery.sinks.tables import write_counted
from refinery.workspace import run_folder

MEDALS = ("Gold", "Silver", "Bronze")


def merge_by_majority(df: DataFrame, key: str, count_as: str = "source_rows") -> DataFrame:
    """One row per ``key``; each text column takes the value found in most of the key's rows.

    Spaces at both ends are dropped first, and text that is then empty counts as
    null. Nulls have no vote; of equally frequent values the greatest by code
    point wins. Equal values are counted before they are shuffled, so a key with
    very many rows costs no more than its distinct values.
    """
    columns = [c for c in string_columns(df) if c != key]
    votes = [F.struct(F.lit(i).alias("at"), F.nullif(F.trim(c), F.lit("")).alias("value"))
             for i, c in enumerate(columns)]
    rows = F.struct(F.lit(-1).alias("at"), F.lit(None).cast("string").alias("value"))
    counted = (df.select(key, F.explode(F.array(rows, *votes)).alias("vote"))
               .where("vote.at = -1 OR vote.value IS NOT NULL")
               .groupBy(key, F.col("vote.at").alias("at"), F.col("vote.value").alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    best = [F.max(F.when(F.col("at") == i, F.struct("n", "value")))["value"].alias(c) for i, c in enumerate(columns)]
    return counted.groupBy(key).agg(*best, F.sum(F.when(F.col("at") == -1, F.col("n"))).alias(count_as))


def athlete_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per athlete, merged from all rows of ``athlete_bio`` with its id."""
    return merge_by_majority(read_table(spark, tables_dir, "athlete_bio"), "athlete_id")


def _name_key(name: str) -> Column:
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def fill_athlete_ids(results: DataFrame, bio: DataFrame) -> DataFrame:
    """``results`` with missing athlete ids found by name, and ``id_source``: given, found or missing.

    Names are compared in lower case without outer spaces. A name that several
    athletes share decides only together with the country code, and only if it
    then names one athlete. Only rows without an id are joined.
    """
    named = bio.where("athlete_id IS NOT NULL").select(
        _name_key("name").alias("_name"), F.col("country_noc").alias("_noc"), "athlete_id").where("_name IS NOT NULL")

    def only(*keys: str) -> DataFrame:
        """The athlete of each key; null where there are several."""
        low, high = F.min("athlete_id"), F.max("athlete_id")
        return bounded_broadcast(named.dropna(subset=list(keys)).groupBy(*keys)
                                 .agg(F.when(low == high, low).alias("_id")))

    lost = results.where("athlete_id IS NULL").withColumn("_name", _name_key("athlete"))
    by_name = only("_name").withColumnRenamed("_id", "_by_name")
    by_both = only("_name", "_noc").withColumnsRenamed({"_id": "_by_both", "_name": "_same_name"})
    found = (lost.join(by_name, "_name", "left")
             .join(by_both, (F.col("_name") == F.col("_same_name")) & (F.col("country_noc") == F.col("_noc")), "left")
             .withColumn("athlete_id", F.coalesce("_by_name", "_by_both"))
             .withColumn("id_source", F.when(F.col("athlete_id").isNull(), "missing").otherwise("found")))
    given = results.where("athlete_id IS NOT NULL").withColumn("id_source", F.lit("given"))
    return given.unionByName(found.select(given.columns))


def results_fill_athlete_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result row, with the athlete id looked up by name where it is missing."""
    return fill_athlete_ids(read_table(spark, tables_dir, "athlete_event_results"),
                            read_table(spark, tables_dir, "athlete_bio"))


def careers(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Years, editions, events and medals of every athlete in ``results`` or ``athletes``.

    Rows are first reduced to one per athlete and event, so repeated rows count once.
    """
    year = F.when(F.substring("edition", 1, 4).rlike("^[0-9]{4}$"), F.substring("edition", 1, 4)).cast("int")
    events = (results.where("athlete_id IS NOT NULL").groupBy("athlete_id", "edition_id", "result_id")
              .agg(F.min(year).alias("first"), F.max(year).alias("last"),
                   *[F.max((F.col("medal") == m).cast("int")).alias(m) for m in MEDALS]))
    counted = events.groupBy("athlete_id", "edition_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(m).alias(m) for m in MEDALS]).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("editions"), F.sum("events").alias("events"), F.min("first").alias("first_year"),
        F.max("last").alias("last_year"), *[F.sum(m).alias(m.lower()) for m in MEDALS])
    numbers = ["editions", "events", *(m.lower() for m in MEDALS)]
    return (athletes.select("athlete_id", "name", "sex", "country_noc").join(counted, "athlete_id", "full")
            .fillna(0, subset=numbers)
            .select("athlete_id", "name", "sex", "country_noc", "editions", "events", "first_year", "last_year",
                    *(m.lower() for m in MEDALS)))


def athlete_careers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the careers of all athletes (replacing the table at ``path``) and return them."""
    path = path or f"{run_folder(spark, 'gold')}/careers"
    rows = write_counted(careers(results_fill_athlete_ids(spark, tables_dir), athlete_dimension(spark, tables_dir)), path)
    print(f"careers: {rows} athletes")
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables registered under their names) that tests compare the jobs with.

_TEXTS = ("name", "sex", "born", "height", "weight", "country", "country_noc", "description", "special_notes")


def _majority_sql(column: str) -> str:
    return (f"(SELECT v FROM (SELECT nullif(trim({column}, ' '), '') AS v FROM athlete_bio b WHERE b.athlete_id = i.athlete_id) "
            "WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v DESC LIMIT 1)")


ATHLETE_DIMENSION_SQL = (
    f"SELECT i.athlete_id, {', '.join(f'{_majority_sql(c)} AS {c}' for c in _TEXTS)}, i.source_rows "
    "FROM (SELECT athlete_id, count(*) AS source_rows FROM athlete_bio GROUP BY athlete_id) i")

RESULTS_FILL_ATHLETE_IDS_SQL = """
WITH b AS (SELECT DISTINCT lower(trim(name, ' ')) AS n, country_noc AS c, athlete_id AS i FROM athlete_bio WHERE trim(name, ' ') <> ''),
r AS (SELECT *, lower(trim(athlete, ' ')) AS n FROM athlete_event_results),
f AS (SELECT r.* EXCLUDE (athlete_id, n), r.athlete_id AS given,
        (SELECT CASE WHEN count(DISTINCT i) = 1 THEN min(i) END FROM b WHERE b.n = r.n) AS one,
        (SELECT CASE WHEN count(DISTINCT i) = 1 THEN min(i) END FROM b WHERE b.n = r.n AND b.c = r.country_noc) AS same FROM r)
SELECT * EXCLUDE (given, one, same), coalesce(given, one, same) AS athlete_id,
  CASE WHEN given IS NOT NULL THEN 'given' WHEN coalesce(one, same) IS NULL THEN 'missing' ELSE 'found' END AS id_source FROM f"""

ATHLETE_CAREERS_SQL = f"""
WITH r AS ({RESULTS_FILL_ATHLETE_IDS_SQL}), d AS ({ATHLETE_DIMENSION_SQL}),
y AS (SELECT *, CASE WHEN regexp_full_match(edition[1:4], '[0-9]{{4}}') THEN edition[1:4]::INT END AS y FROM r WHERE athlete_id IS NOT NULL),
c AS (SELECT athlete_id, count(DISTINCT edition_id) AS editions, count(DISTINCT (edition_id, result_id)) AS events,
  min(y) AS first_year, max(y) AS last_year,
  count(DISTINCT (edition_id, result_id)) FILTER (medal = 'Gold') AS gold,
  count(DISTINCT (edition_id, result_id)) FILTER (medal = 'Silver') AS silver,
  count(DISTINCT (edition_id, result_id)) FILTER (medal = 'Bronze') AS bronze FROM y GROUP BY athlete_id)
SELECT athlete_id, d.name, d.sex, d.country_noc, coalesce(editions, 0) AS editions, coalesce(events, 0) AS events, first_year,
  last_year, coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver, coalesce(bronze, 0) AS bronze FROM c FULL JOIN d USING (athlete_id)"""
