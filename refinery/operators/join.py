"""Fact-to-dimension equi-joins with explicit column-clash handling.

Two clash policies exist because the batch and the stream jobs resolve the
shared ``country_noc`` column differently:

* ``join_prefixed`` keeps both sides' clashing columns under prefixes and the
  key once (the batch gold stage);
* ``join_fact_wins`` joins by key name and drops the dimension's clashing
  columns, so the fact's values survive even when null (the stream job).

Null keys never match (inner equality). The dimension is broadcast only after
``bounded_broadcast`` has measured its projected size; above the bound the
join stays a shuffle join, where adaptive execution splits a hot key's
partition of the fact side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, StringType)

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024  # largest dimension worth shipping to every task
_ROW_OVERHEAD = 16  # bytes per row on top of the values, for the hashed relation


def size_bound_bytes(df: DataFrame) -> int:
    """Bytes the rows of ``df`` take at most in memory, measured with one aggregate job.

    Fixed-width columns count 8 bytes, text and binary their byte length, plus
    a per-row overhead. The figure is an upper bound of the broadcast relation.
    """
    fixed = 0
    varlen = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            varlen.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, BinaryType):
            varlen.append(F.coalesce(F.length(F.col(f.name)), F.lit(0)))
        else:
            fixed += 8
    per_row = F.lit(fixed + _ROW_OVERHEAD)
    for v in varlen:
        per_row = per_row + v.cast("long")
    total = df.agg(F.sum(per_row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether the measured size of ``df`` is within ``max_bytes`` (a negative bound: never)."""
    return size_bound_bytes(df) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_bytes``, else ``df`` as is."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_prefixed(fact: DataFrame, dim: DataFrame, key: str,
                  fact_prefix: str, dim_prefix: str,
                  dim_key: str | None = None, key_as: str | None = None,
                  max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner join on ``fact[key] == dim[dim_key]``; clashing columns get prefixes.

    The key appears once, named ``key_as`` (default ``key``). Every other
    column present on both sides is renamed ``fact_prefix + name`` and
    ``dim_prefix + name``.
    """
    dim_key = dim_key or key
    key_as = key_as or key
    fact_cols = [c for c in fact.columns if c != key]
    dim_cols = [c for c in dim.columns if c != dim_key]
    clash = set(fact_cols) & set(dim_cols)
    f = fact.select(F.col(key).alias(key_as),
                    *[F.col(c).alias(fact_prefix + c if c in clash else c) for c in fact_cols])
    d = dim.select(F.col(dim_key).alias(key_as),
                   *[F.col(c).alias(dim_prefix + c if c in clash else c) for c in dim_cols])
    if max_broadcast_bytes is not None:
        d = bounded_broadcast(d, max_broadcast_bytes)
    return f.join(d, on=key_as, how="inner")


def join_fact_wins(fact: DataFrame, dim: DataFrame, key: str | Sequence[str],
                   max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner join by key name; the dimension's non-key columns that clash are dropped."""
    keys = _as_list(key)
    d = dim.select(*keys, *[c for c in dim.columns if c not in keys and c not in fact.columns])
    if max_broadcast_bytes is not None:
        d = bounded_broadcast(d, max_broadcast_bytes)
    return fact.join(d, on=keys, how="inner")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; an unknown source column is an error, never a silent no-op."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}; have {df.columns}")
    return df.withColumnsRenamed(mapping)


def with_prefix(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Rename ``columns`` to ``prefix + name``."""
    return rename_columns(df, {c: prefix + c for c in columns})
