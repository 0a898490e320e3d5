"""The daily refinement run: landing CSV -> bronze -> silver -> gold.

* bronze: each landed CSV file as read (header names, inferred or declared
  types), stored as Parquet;
* silver: every text column cleaned with the character rule (null becomes
  ``None``), then exact repeated rows dropped;
* gold: the fact joined with its dimension and exact means of the
  dimension's measures per group, stamped with the run time.

Each stage reads only the layer before it, replaces its own target (a rerun
with the same input leaves the same tables) and reports rows read and
written, gathered by ``observe`` during the write itself. Layer folders are
arguments; nothing about locations or connections is fixed here.

Gold is planned for skew. A dimension within the measured broadcast bound is
broadcast and the join runs map-side, so a hot key never meets a shuffle and
the only shuffle is the grouping's, after its map-side partial step. A larger
dimension is joined by shuffle; then the fact side is first reduced to one
row per (key, fact group values) with its multiplicity, which collapses a
hot key to a handful of rows before the join, and the means are weighted,
which gives exactly the per-pair means.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from refinery.functions.numbers import lenient_number, strict_number
from refinery.functions.text import clean_string_columns
from refinery.operators.aggregate import exact_means
from refinery.operators.join import DEFAULT_BROADCAST_BYTES, bounded_broadcast, fits_broadcast
from refinery.operators.rows import drop_duplicate_rows, run_time_literal
from refinery.sinks.tables import counting, finished_folders, observation, write_counted
from refinery.sources.files import read_landed_csv


@dataclass(frozen=True)
class Layers:
    """Folders of the three layers; each table is a sub-folder named after it."""

    bronze: str
    silver: str
    gold: str

    def path(self, layer: str, table: str) -> str:
        return f"{getattr(self, layer)}/{table}"


@dataclass(frozen=True)
class GoldSpec:
    """How the gold table is built from a fact and a dimension silver table."""

    name: str
    fact: str
    dim: str
    fact_key: str
    dim_key: str
    fact_groups: Sequence[str]
    dim_groups: Mapping[str, str]          # dimension column -> output name
    measures: Mapping[str, str]            # output name -> dimension column
    time_column: str | None = "timestamp"    # None: no run time column
    digits: int | None = None              # None: unrounded means
    output_order: Sequence[str] | None = None


ATHLETE_GOLD = GoldSpec(
    name="avg_stats",
    fact="athlete_event_results",
    dim="athlete_bio",
    fact_key="athlete_id",
    dim_key="athlete_id",
    fact_groups=("sport", "medal"),
    dim_groups={"sex": "sex", "country_noc": "bio_country_noc"},
    measures={"avg_weight": "weight", "avg_height": "height"},
)

ATHLETE_TABLES = ("athlete_bio", "athlete_event_results")


@dataclass
class StageCount:
    stage: str
    table_name: str
    rows_in: int | None
    rows_out: int | None


@dataclass
class RunReport:
    """Row counts per stage and table of one run, in stage order."""

    counts: list[StageCount] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


class MissingLandingFile(FileNotFoundError):
    """A listed table has no landing file and skipping was not asked for."""


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (cond() if cond else None) == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


ERASED = "_erased"  # ids whose rows must not come back, beside the bronze tables


def erased_ids(spark: SparkSession, layers: Layers) -> DataFrame | None:
    """The ids erased so far, in a column named as the tables' key; None if there are none."""
    path = layers.path("bronze", ERASED)
    parts = finished_folders(spark, path, "erasure")
    return spark.read.parquet(*[f"{path}/erasure={n}" for n in parts]) if parts else None


def without_erased(df: DataFrame, erased: DataFrame | None) -> DataFrame:
    """``df`` without rows of erased ids; rows without an id stay, and so do tables without that column."""
    if erased is None or erased.columns[0] not in df.columns:
        return df
    return df.join(bounded_broadcast(erased), erased.columns[0], "left_anti").select(*df.columns)


def land_table(spark: SparkSession, landing_file: str, bronze_path: str,
               schema: StructType | str | None = None, multi_line: bool = True,
               erased: DataFrame | None = None) -> tuple[int, int]:
    """Landing CSV -> bronze Parquet; returns (CSV records read, rows written).

    These are equal unless rows of ``erased`` ids are left out.
    """
    df, read = counting(read_landed_csv(spark, landing_file, schema, multi_line), "landed")
    rows = write_counted(without_erased(df, erased), bronze_path)
    return int(read.get["rows"]), rows


def land_tables(spark: SparkSession, landing_dir: str, layers: Layers,
                tables: Sequence[str], skip_missing: bool = False,
                schemas: Mapping[str, StructType] | None = None,
                multi_line: bool = True) -> RunReport:
    """Land every listed table (``{landing_dir}/{table}.csv``) to bronze.

    A missing landing file fails the run, or with ``skip_missing`` is reported
    as skipped and no bronze table is written for it. ``multi_line=False``
    lets Spark split large files when no value holds a line break. Rows of
    erased ids (see ``refinery.plans.erasure``) don't land.
    """
    report, erased = RunReport(), erased_ids(spark, layers)
    for table in tables:
        src = f"{landing_dir}/{table}.csv"
        try:
            read, rows = land_table(spark, src, layers.path("bronze", table), (schemas or {}).get(table),
                                    multi_line, erased)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            if not skip_missing:
                raise MissingLandingFile(f"landing file for {table} is missing: {src}") from err
            print(f"landing: skipped {table}, no file at {src}")
            report.skipped.append(table)
            report.counts.append(StageCount("bronze", table, None, None))
            continue
        report.counts.append(StageCount("bronze", table, read, rows))
    return report


def refine_frame(df: DataFrame, null_as: str | None = "None",
                 strict_measures: Sequence[str] = ()) -> DataFrame:
    """Silver rule: clean every text column, then keep each distinct row once.

    ``strict_measures`` are not cleaned but replaced by the strict number of
    their text first, so ``77-80`` or ``-5`` can never turn into a measure by
    losing characters.
    """
    if strict_measures:
        df = df.withColumns({m: strict_number(m) for m in strict_measures})
    return drop_duplicate_rows(clean_string_columns(df, null_as))


def refine_table(spark: SparkSession, bronze_path: str, silver_path: str,
                 strict_measures: Sequence[str] = ()) -> tuple[int, int]:
    """Bronze -> silver; returns (rows read, rows written)."""
    src, obs_in = counting(spark.read.parquet(bronze_path), "silver_in")
    rows_out = write_counted(refine_frame(src, strict_measures=strict_measures), silver_path)
    return int(obs_in.get["rows"]), rows_out


@dataclass(frozen=True)
class GoldPairs:
    """Joined fact and dimension rows, ready to be averaged per group."""

    rows: DataFrame
    groups: list[str]
    measures: dict[str, str]
    weight: str | None


def gold_pairs(fact: DataFrame, dim: DataFrame, spec: GoldSpec, pairs_observation: Observation | None = None,
               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> GoldPairs:
    """Join ``fact`` and ``dim`` for the means that ``spec`` asks for.

    Text measures are read as lenient numbers; numeric ones are used as they
    are. ``pairs_observation`` receives the number of joined fact-dimension
    pairs (metric ``pairs``) when the result is written.
    """
    dim_fields = {f.name: f.dataType for f in dim.schema.fields}
    measure_cols = {}
    for out, src in spec.measures.items():
        c = F.col(src)
        measure_cols[f"_m_{out}"] = (lenient_number(c) if isinstance(dim_fields[src], StringType)
                                     else c.cast("double"))
    d = dim.where(F.col(spec.dim_key).isNotNull()).select(
        F.col(spec.dim_key).alias("_k"),
        *[F.col(src).alias(out) for src, out in spec.dim_groups.items()],
        *[e.alias(n) for n, e in measure_cols.items()],
    )
    facts = fact.where(F.col(spec.fact_key).isNotNull())
    if fits_broadcast(d, max_broadcast_bytes):
        # Map-side join; the means' partial aggregation collapses rows before the only shuffle.
        keyed = facts.select(F.col(spec.fact_key).alias("_k"), *spec.fact_groups)
        weight = None
        d = F.broadcast(d)
    else:
        # Shuffle join: first one row per (key, fact group values) with its multiplicity.
        keyed = (facts.groupBy(F.col(spec.fact_key).alias("_k"), *spec.fact_groups)
                 .agg(F.count(F.lit(1)).alias("_n")))
        weight = "_n"
    pairs = keyed.join(d, "_k")
    if pairs_observation is not None:
        n = F.count(F.lit(1)) if weight is None else F.sum("_n")
        pairs = pairs.observe(pairs_observation, F.coalesce(n, F.lit(0)).cast("long").alias("pairs"))
    return GoldPairs(pairs, list(spec.fact_groups) + list(spec.dim_groups.values()),
                     {o: f"_m_{o}" for o in spec.measures}, weight)


def stamped_gold(means: DataFrame, spec: GoldSpec, run_ts: dt.datetime | None) -> DataFrame:
    """The gold table's columns in order, with the run time."""
    stamp_cols = []
    if spec.time_column:
        means = means.withColumn(spec.time_column, run_time_literal(run_ts))
        stamp_cols = [spec.time_column]
    groups = list(spec.fact_groups) + list(spec.dim_groups.values())
    order = (list(spec.output_order) if spec.output_order
             else groups + list(spec.measures) + stamp_cols)
    return means.select(*order)


def gold_frame(fact: DataFrame, dim: DataFrame, spec: GoldSpec, run_ts: dt.datetime | None,
               pairs_observation: Observation | None = None,
               max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` and ``dim`` and compute the spec's means per group (see ``gold_pairs``)."""
    pairs = gold_pairs(fact, dim, spec, pairs_observation, max_broadcast_bytes)
    means = exact_means(pairs.rows, pairs.groups, pairs.measures, digits=spec.digits, weight=pairs.weight)
    return stamped_gold(means, spec, run_ts)


def build_gold(spark: SparkSession, layers: Layers, spec: GoldSpec, run_ts: dt.datetime,
               dim: DataFrame | None = None) -> tuple[int, int]:
    """Silver -> gold for ``spec``; returns (joined pairs, groups written).

    ``dim`` replaces the silver dimension when the caller prepared it differently.
    """
    fact = spark.read.parquet(layers.path("silver", spec.fact))
    if dim is None:
        dim = spark.read.parquet(layers.path("silver", spec.dim))
    obs = observation(f"gold_pairs_{spec.name}")
    rows = write_counted(gold_frame(fact, dim, spec, run_ts, obs), layers.path("gold", spec.name))
    return int(obs.get["pairs"]), rows


def run_daily(spark: SparkSession, landing_dir: str, layers: Layers, run_ts: dt.datetime,
              spec: GoldSpec = ATHLETE_GOLD, tables: Sequence[str] | None = None,
              skip_missing: bool = False, preview_rows: Mapping[str, int] | None = None,
              multi_line: bool = True,
              schemas: Mapping[str, StructType] | None = None) -> RunReport:
    """Run bronze, silver and gold in strict order; any failure stops the run.

    ``schemas`` (table -> schema) spares the landing read its pass for type
    inference. If a table that gold needs was skipped, gold stays as it is and
    its count in the report is None.

    ``preview_rows`` (stage -> n) prints a bounded preview and the column
    layout after each stage write, as an operator check. ``multi_line`` is
    passed to the landing read.
    """
    tables = list(tables) if tables is not None else [spec.dim, spec.fact]
    report = land_tables(spark, landing_dir, layers, tables, skip_missing, schemas, multi_line)
    if preview_rows:
        for t in tables:
            if t not in report.skipped:
                preview_table(spark, layers.path("bronze", t), preview_rows.get("bronze", 40))
    for t in tables:
        if t in report.skipped:
            continue
        rows_in, rows_out = refine_table(spark, layers.path("bronze", t), layers.path("silver", t))
        report.counts.append(StageCount("silver", t, rows_in, rows_out))
        if preview_rows:
            preview_table(spark, layers.path("silver", t), preview_rows.get("silver", 40))
    missing = [t for t in (spec.dim, spec.fact) if t in report.skipped]
    if missing:
        print(f"gold: {spec.name} left as it is, nothing landed for {', '.join(missing)}")
        report.counts.append(StageCount("gold", spec.name, None, None))
        return report
    pairs, groups = build_gold(spark, layers, spec, run_ts)
    report.counts.append(StageCount("gold", spec.name, pairs, groups))
    if preview_rows:
        preview_table(spark, layers.path("gold", spec.name), preview_rows.get("gold", 30))
    return report


def preview_table(spark: SparkSession, path: str, n: int) -> tuple[int, int]:
    """Print up to ``n`` rows and the column layout of a stage output.

    Returns (rows shown, column count). Only the ``n`` preview rows reach the
    driver.
    """
    df = spark.read.parquet(path)
    rows = df.limit(n).collect()
    print(f"preview of {path}: {len(rows)} rows")
    for r in rows:
        print(r)
    df.printSchema()
    return len(rows), len(df.columns)
