"""Parquet table writes that report their own row counts.

Counts are gathered with ``DataFrame.observe`` while the write runs, so a
stage never reads its data a second time to learn how many rows it wrote.
Writes replace the target folder, which makes a rerun of a stage with the
same input leave the same table instead of failing or doubling it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_ids = itertools.count()


def observation(name: str) -> Observation:
    """A new ``Observation`` with a name unique in this process."""
    return Observation(f"{name}_{next(_ids)}")


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path`` and return the rows written."""
    obs = Observation(f"rows_written_{next(_ids)}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def counting(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached; read ``obs.get['rows']`` after an action."""
    obs = Observation(f"{name}_{next(_ids)}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether the last write of the table at ``path`` ran to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def finished_folders(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers ``N`` of the finished folders ``key=N`` under ``path``, found by listing folders only."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = jvm.org.apache.hadoop.fs.Path
    names = [st.getPath().getName() for st in fs.listStatus(root)
             if st.isDirectory() and fs.exists(done(st.getPath(), "_SUCCESS"))]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{key}="))
