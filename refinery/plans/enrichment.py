"""Enrichment of result rows with the athlete dimension.

One aggregate serves the batch table, the topic read once, and the stream:
result rows (decoded messages or table rows) pair with every valid athlete
row of the same ``athlete_id``; per (sport, medal, sex, country_noc) the exact
means of height and weight are rounded half away from zero to one decimal.
``country_noc`` is the result row's, ``sex`` the athlete's.

Athletes are valid when both measures parse: leniently (NaN and infinities
pass and propagate into the means) or strictly (finite plain decimals only).

For a batch input the result rows are first reduced to one row per
(athlete_id, sport, medal, country_noc) with their multiplicity, so a hot
athlete never lands in one oversized join task; a stream joins rows as they
come and keeps the running sums in the state store. Both give the same exact
values, for any split of the input into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from refinery.functions.json import decode_json, is_json_object, message_value_text
from refinery.operators.aggregate import exact_means
from refinery.operators.join import DEFAULT_BROADCAST_BYTES, fits_broadcast
from refinery.operators.rows import keep_valid_measures

# Fixed schema of a result message: eleven fields, all nullable.
RESULT_SCHEMA = StructType([
    StructField("edition", StringType()),
    StructField("edition_id", IntegerType()),
    StructField("country_noc", StringType()),
    StructField("sport", StringType()),
    StructField("event", StringType()),
    StructField("result_id", IntegerType()),
    StructField("athlete", StringType()),
    StructField("athlete_id", IntegerType()),
    StructField("pos", StringType()),
    StructField("medal", StringType()),
    StructField("isTeamSport", StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]
GROUPS = ["sport", "medal", "sex", "country_noc"]
MEASURES = ("height", "weight")
OUTPUT = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp"]


def valid_athletes(bio: DataFrame, strict: bool = False) -> DataFrame:
    """Athlete rows whose height and weight both parse (lenient or strict)."""
    return keep_valid_measures(bio, MEASURES, strict=strict)


def _once(**columns: Column) -> Column:
    """The columns, computed once for each row however many later filters and fields use them."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def decode_results(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Result fields decoded from each record's value.

    Values that are not one complete JSON object give all fields null, also
    when the parser could have read a prefix (``{"sport":"x"} trailing``).
    A field of the wrong JSON type is null on its own. The object test and
    the decode are two parses, because a field type mismatch and a malformed
    text look the same to a single parse with a corrupt-record column.
    """
    text = message_value_text("value")
    data = F.when(is_json_object(text), decode_json(text, RESULT_SCHEMA))
    return (records.select(*keep, _once(_m=data))
            .select(*keep, *[f"_m.{c}" for c in RESULT_COLUMNS]))


def classify_records(records: DataFrame) -> DataFrame:
    """Each record with ``status`` valid/quarantine, ``raw`` text and decoded fields.

    A record is valid when its value is one complete JSON object; otherwise
    it is quarantined with its raw text (null when the value is null).
    """
    text = message_value_text("value")
    data = F.when(is_json_object(text), decode_json(text, RESULT_SCHEMA))
    ok = F.col("_m").isNotNull()
    return records.select("partition", "offset", _once(_text=text, _m=data)).select(
        "partition", "offset",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        F.when(~ok, F.col("_text")).alias("raw"),
        *[f"_m.{c}" for c in RESULT_COLUMNS],
    )


def enriched_aggregate(results: DataFrame, athletes: DataFrame, digits: int | None = 1,
                       timestamp: Column | None = None, preaggregate: bool | None = None,
                       max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Rounded means of athlete height and weight per result group.

    ``results`` needs athlete_id, sport, medal and country_noc; ``athletes``
    needs athlete_id, sex and double height and weight (see ``valid_athletes``).
    ``timestamp`` defaults to the processing time (per micro-batch in a stream).
    """
    a = athletes.select(F.col("athlete_id").cast("long").alias("athlete_id"), "sex",
                        F.col("height").cast("double").alias("_h"),
                        F.col("weight").cast("double").alias("_w"))
    fits = not results.isStreaming and fits_broadcast(a, max_broadcast_bytes)
    if preaggregate is None:
        # A broadcast join runs map-side, and the means' partial aggregation
        # collapses rows before the only shuffle. A shuffle join would carry a
        # hot key's rows to one task, so the results are first reduced to one
        # row per (athlete, group values) with its multiplicity. A stream
        # allows only one aggregation, so it never pre-aggregates.
        preaggregate = not fits and not results.isStreaming
    keys = ["sport", "medal", "country_noc"]
    r = results.where(F.col("athlete_id").isNotNull()).select(
        F.col("athlete_id").cast("long").alias("athlete_id"), *keys)
    weight = None
    if preaggregate:
        r = r.groupBy("athlete_id", *keys).agg(F.count(F.lit(1)).alias("_n"))
        weight = "_n"
    if results.isStreaming:
        # The cap of a micro-batch bounds its rows, however many athletes there are. So the rows go
        # to the athletes, which no batch has to shuffle or collect.
        r = F.broadcast(r)
    pairs = r.join(F.broadcast(a) if fits else a, "athlete_id")
    out = exact_means(pairs, GROUPS, {"avg_height": F.col("_h"), "avg_weight": F.col("_w")},
                      digits=digits, weight=weight)
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return out.withColumn("timestamp", ts).select(*OUTPUT)
