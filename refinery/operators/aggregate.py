"""Grouped means that are exact and reproducible.

A mean over doubles depends on the order the values are added in, so the same
rows split differently over tasks or micro-batches can round a tie to a
different first decimal. Here every value is read as the decimal number that
its text shows and added up as such, which is exact and independent of order.
Sums are kept apart by the size of the values, so that numbers of 1e16 or more
and small ones in the same group keep all their digits: each size has its own
decimal places (see ``SIZES``). The mean is then rounded half away from zero
with integer arithmetic (``digits`` set) or divided once in double precision
(``digits`` None).

Non-finite inputs follow IEEE rules: any NaN makes the mean NaN; otherwise an
infinity makes it infinite (NaN when both signs occur). Nulls are ignored; a
group without values gets null. Digits after the 16th decimal place are
dropped, and a group with a value of 1e28 or more gets the plain double mean.

The state of a mean is plain sums and maxima (``mean_states``). So Spark
pre-aggregates map-side, the same expressions run in a streaming aggregation,
and stored states of parts of the data merge into the state of all of it
(``merge_states``) before ``finish_means`` turns it into means.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.join import DEFAULT_BROADCAST_BYTES, bounded_broadcast

#: Sizes of values: the bound below which a value has this size, and the type that adds it up. A
#: double has 17 digits at most, so each type keeps all digits, and its sum has room for 10**10 rows.
SIZES = ((1e10, "decimal(27,16)"), (1e19, "decimal(27,7)"), (1e28, "decimal(28,0)"))
PLACES = 16  # decimal places that are kept
_INF = float("inf")
_SUM, _MAX = ("n", "dsum", *(f"s{i}" for i in range(len(SIZES)))), ("nan", "pinf", "ninf", "big")


def _whole(places: int) -> Column:
    return F.lit(f"1e{places}").cast("decimal(38,0)")


def _parts(name: str, value: Column, weight: Column | None) -> dict[str, Column]:
    """Aggregate state for one measure: a sum for each size, the count and flags."""
    w = F.lit(1) if weight is None else weight
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(_INF))
    state = {
        "n": F.sum(F.when(value.isNotNull(), w)),
        "nan": F.max(F.isnan(value)),
        "pinf": F.max(value == F.lit(_INF)),
        "ninf": F.max(value == F.lit(-_INF)),
        "big": F.max(finite & (F.abs(value) >= F.lit(SIZES[-1][0]))),
        "dsum": F.sum(F.when(finite, value) * w),
    }
    least = 0.0
    for i, (bound, kind) in enumerate(SIZES):
        held = F.when((F.abs(value) >= F.lit(least)) & (F.abs(value) < F.lit(bound)), value).cast(kind)
        state[f"s{i}"] = F.sum(held if weight is None else held * w.cast("decimal(10,0)"))
        least = bound
    return {f"_{name}_{part}": column for part, column in state.items()}


def _finished(df: DataFrame, name: str, digits: int | None) -> DataFrame:
    """``df`` with the mean ``name``. Each step uses columns of the step before, so none is computed twice."""
    def col(part: str) -> Column:
        return F.col(f"_{name}_{part}")

    sums = [F.coalesce(col(f"s{i}"), F.lit(0)) for i in range(len(SIZES))]
    whole = [F.floor(s).cast("decimal(38,0)") for s in sums]
    rest = [(s - F.floor(s)).cast(f"decimal({PLACES + 2},{PLACES})") for s in sums]
    df = df.withColumns({f"_{name}_whole": sum(whole[1:], whole[0]).cast("decimal(38,0)"),
                         f"_{name}_rest": sum(rest[1:], rest[0]).cast(f"decimal({PLACES + 2},{PLACES})")})
    # All digits as one whole number. A larger sum than this has no decimal places that a mean could show.
    units = (col("whole").cast("decimal(21,0)") * _whole(PLACES).cast(f"decimal({PLACES + 1},0)")
             + (col("rest") * _whole(PLACES).cast(f"decimal({PLACES + 1},0)")).cast("decimal(20,0)"))
    df = df.withColumn(f"_{name}_units", F.when(F.abs(col("whole")) < _whole(20), units).cast("decimal(38,0)"))
    n = col("n")
    if digits is None:
        exact = col("units").cast("double") / (n.cast("double") * F.lit(10.0 ** PLACES))
        coarse, plain = col("whole").cast("double") / n, col("dsum") / n
    else:
        # Half away from zero, in whole numbers: units / (n * 10^(PLACES - digits)).
        share = F.try_multiply(n.cast("decimal(20,0)"), _whole(PLACES - digits).cast(f"decimal({PLACES + 1},0)"))
        df = df.withColumn(f"_{name}_share", share.cast("decimal(38,0)"))
        df = df.withColumn(f"_{name}_over", F.abs(col("units")) % F.when(n > 0, col("share")))
        steps = (F.try_divide(F.abs(col("units")) - col("over"), col("share")).cast("double")
                 + F.when(col("over") >= col("share") - col("over"), 1.0).otherwise(0.0))
        exact = F.signum(col("units")) * steps / F.lit(float(10 ** digits))
        coarse, plain = (F.round(c / n, digits) for c in (col("whole").cast("double"), col("dsum")))
    mean = (
        F.when(n.isNull() | (n == 0), F.lit(None).cast("double"))
        .when(col("nan") | (col("pinf") & col("ninf")), F.lit(float("nan")))
        .when(col("pinf"), F.lit(_INF))
        .when(col("ninf"), F.lit(-_INF))
        .when(col("big"), plain)
        .when(col("units").isNull(), coarse)
        .otherwise(exact)
    )
    columns = [f"_{name}_{part}" for part in ("whole", "rest", "units", "share", "over")]
    return df.withColumn(name, mean).drop(*columns)


def mean_states(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column | str],
                weight: Column | str | None = None, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Group ``df`` by ``keys`` and add up the state of each measure's mean.

    Arguments as in ``exact_means``. The state columns of a measure ``m`` are named ``_m_...``.
    """
    w = None if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    aggs: dict[str, Column] = {}
    for name, value in measures.items():
        v = F.col(value) if isinstance(value, str) else value
        aggs.update(_parts(name, v.cast("double"), w))
    aggs.update(extra or {})
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])


def merge_states(states: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """One state for each group from the states of several parts of the data."""
    aggs = [f(column).cast(states.schema[column].dataType).alias(column) for m in measures
            for f, parts in ((F.sum, _SUM), (F.max, _MAX)) for column in (f"_{m}_{part}" for part in parts)]
    return states.groupBy(*keys).agg(*aggs)


def finish_means(states: DataFrame, measures: Iterable[str], digits: int | None = None) -> DataFrame:
    """Replace the state columns by the means."""
    measures = list(measures)
    for name in measures:
        states = _finished(states, name, digits)
    return states.drop(*[f"_{m}_{part}" for m in measures for part in (*_SUM, *_MAX)])


def exact_means(df: DataFrame, keys: Sequence[str | Column],
                measures: Mapping[str, Column | str], digits: int | None = None,
                weight: Column | str | None = None,
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Group ``df`` by ``keys`` and compute exact means of ``measures``.

    ``measures`` maps output names to double columns. ``weight`` (optional) is
    a row multiplicity, for inputs that were pre-aggregated before a join.
    ``extra`` adds further aggregate columns (counts, for example).
    """
    return finish_means(mean_states(df, keys, measures, weight, extra), measures, digits)


def joined_means(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                 groups: Sequence[str], measures: Mapping[str, str], digits: int | None = 1,
                 max_broadcast_bytes: int | None = None) -> DataFrame:
    """Exact means over the pairs of a fact-dimension inner equi-join.

    Works for a batch or a streaming ``facts`` with a static ``dim``; group
    and measure columns may come from either side (names must not clash).
    """
    d = dim.where(F.col(dim_key).isNotNull())
    d = bounded_broadcast(d, max_broadcast_bytes or DEFAULT_BROADCAST_BYTES)
    pairs = facts.join(d, facts[fact_key] == d[dim_key])
    return exact_means(pairs, list(groups), {o: F.col(c) for o, c in measures.items()}, digits)
