"""Locations for the files a job writes for itself (checkpoints, layers, topics).

Jobs never invent a machine-local temporary folder: everything they write on
their own goes below the shared folder the cluster names in
``spark.checkpoint.dir``, in a new sub-folder per run. A session without that
setting uses a folder below its configured warehouse location
(``spark.sql.warehouse.dir``) and makes it the checkpoint folder too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job files, set up as its checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_job_files"
    sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
