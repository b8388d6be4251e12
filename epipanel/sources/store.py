"""Durable, versioned tables for jobs that keep results between runs.

A ``CommittedTable`` stores each new version of a table under
``<root>/data/version=N`` and then records a one-row commit under
``<root>/_commits/version=N`` holding the run's cutoff or stream batch id.
Readers only trust committed versions, so a run that stops between the two
writes is simply repeated: its data folder is overwritten and nothing is lost
or counted twice. Every write is an ordinary Spark write, so this works on any
file system the cluster shares, and each version cuts the lineage of the one
before.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("cutoff", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for durable job state below the session's ``spark.checkpoint.dir``.

    The cluster names the shared folder; only a local session without one gets
    a fresh temporary folder of its own, which is then also used as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="epipanel-")
    if not sc.getCheckpointDir():
        # checkpoint() uses the context's folder; make it the configured shared one.
        sc.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` in the shared folder."""
    return shared_folder(spark, "epipanel", f"{name}-{uuid.uuid4().hex[:12]}")


class CommittedTable:
    """A table replaced version by version, each version committed with its metadata."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(f"{self.root}/_commits")
            df.schema
            return df
        except AnalysisException:
            return None

    def latest_commit(self) -> dict | None:
        """The newest commit as a dict (version, cutoff, batch_id), or None."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version; an empty table of ``schema`` before the first."""
        commit = self.latest_commit()
        if commit is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/data/version={commit['version']}")

    def commit(self, df: DataFrame, cutoff: _dt.datetime | None = None, batch_id: int | None = None) -> int:
        """Write ``df`` as the next version, then commit it with its metadata."""
        last = self.latest_commit()
        version = 1 if last is None else int(last["version"]) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/data/version={version}")
        marker = self.spark.createDataFrame(
            [(cutoff, batch_id, _dt.datetime.now(_dt.timezone.utc))], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/version={version}")
        return version
