"""Medal tables of editions: each country's medals and its place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.plans.identity import MEDALS
from refinery.plans.tables import read_table


def medal_table(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze medals of each country at each edition, and its rank by them.

    Repeated rows count once. In a team event, one in which any row says so, a
    country's rows with the same medal are one medal. Countries equal in all
    three counts share a rank, and the next ranks stay empty. An event is
    reduced to its countries and medals before its rows meet.
    """
    team = F.max(F.coalesce(F.col("isTeamSport") == "True", F.lit(False)))
    shares = (results.distinct().groupBy("edition_id", "result_id", "country_noc", "medal")
              .agg(F.count(F.lit(1)).alias("rows"), team.alias("team")))
    any_team = F.max("team").over(Window.partitionBy("edition_id", "result_id"))
    won = (shares.withColumn("won", F.when(any_team, 1).otherwise(F.col("rows"))).where(F.col("medal").isin(*MEDALS)))
    counts = {m.lower(): F.coalesce(F.sum(F.when(F.col("medal") == m, F.col("won"))), F.lit(0)) for m in MEDALS}
    table = won.groupBy("edition_id", "country_noc").agg(*[c.alias(n) for n, c in counts.items()], F.sum("won").alias("total"))
    best = Window.partitionBy("edition_id").orderBy(*[F.col(n).desc() for n in counts])
    return table.withColumn("rank", F.rank().over(best))


def edition_medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medal table of every edition in ``athlete_event_results``."""
    return medal_table(read_table(spark, tables_dir, "athlete_event_results"))


# Reference SQL (DuckDB, tables registered under their names) that tests compare the job with.

EDITION_MEDAL_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM athlete_event_results),
t AS (SELECT DISTINCT edition_id, result_id FROM r WHERE isTeamSport = 'True'),
m AS (SELECT edition_id, result_id, country_noc, medal, row_number() OVER () AS one FROM r
      WHERE medal IN ('Gold', 'Silver', 'Bronze') AND (edition_id, result_id) NOT IN (SELECT (edition_id, result_id) FROM t)
      UNION ALL SELECT DISTINCT edition_id, result_id, country_noc, medal, 0 FROM r SEMI JOIN t USING (edition_id, result_id)
      WHERE medal IN ('Gold', 'Silver', 'Bronze')),
c AS (SELECT edition_id, country_noc, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
      count(*) FILTER (medal = 'Bronze') AS bronze, count(*) AS total FROM m GROUP BY edition_id, country_noc)
SELECT *, rank() OVER (PARTITION BY edition_id ORDER BY gold DESC, silver DESC, bronze DESC) AS rank FROM c"""
