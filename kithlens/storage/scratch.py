"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table does three things for a job. It cuts lineage and outlives any executor. It tells
the optimizer its true size, so that it is broadcast only when it is small. And it reaches a join
through a plain shuffle, which adaptive execution needs on both sides before it splits a hot key;
an aggregate on the join key would pin each key to one task.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithlens.storage.folders import resolve_hadoop_path

# Maps each shared directory to this process's scratch subdirectory.
_process_scratch_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under this process's scratch directory."""
    shared_dir = get_shared_folder(spark)
    scratch_dir = _process_scratch_folders.setdefault(
        shared_dir, f"{shared_dir}/kithlens-{uuid.uuid4().hex}"
    )
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Any results not saved elsewhere are lost."""
    while _process_scratch_folders:
        _, scratch_dir = _process_scratch_folders.popitem()
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


class ScratchTable:
    """An intermediate table that retains only its latest contents, such as the state of an iterative algorithm."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None
        self.metrics: dict[str, Any] = {}

    def store(self, rows: DataFrame, /, **metrics: Column) -> DataFrame:
        """Overwrite the table with `rows`, which may derive from its current contents, and read it back.

        The aggregates in `metrics` are observed during the write and stored in `self.metrics`.
        """
        path = new_scratch_path(self._spark, "table")
        self.metrics = _write(rows, path, metrics)
        self.discard()
        self._path = path
        return self._spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory created by the last `store` call."""
        if self._path:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._path)
            fs.delete(hadoop_path, True)
            self._path = None


class ScratchParts:
    """An append-only intermediate table that is written incrementally and read back in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []
        self.parts: list[DataFrame] = []
        self.metrics: dict[str, Any] = {}

    def add(self, rows: DataFrame, /, **metrics: Column) -> DataFrame:
        """Write `rows` as a new part and read it back; see `ScratchTable.store` for `metrics`."""
        path = new_scratch_path(self._spark, "part")
        self.metrics = _write(rows, path, metrics)
        self._paths.append(path)
        self.parts.append(self._spark.read.schema(rows.schema).parquet(path))
        return self.parts[-1]

    def read(self) -> DataFrame:
        """Read all parts as a single DataFrame."""
        return self._spark.read.schema(self.parts[0].schema).parquet(*self._paths)

    def discard(self) -> None:
        """Delete the directories created by `add`."""
        while self._paths:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._paths.pop())
            fs.delete(hadoop_path, True)
        self.parts.clear()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory and read them back to avoid recomputation."""
    return ScratchTable(rows.sparkSession).store(rows)


def _write(rows: DataFrame, path: str, metrics: dict[str, Column]) -> dict[str, Any]:
    if not metrics:
        rows.write.parquet(path)
        return {}
    observation = Observation()
    rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    ).write.parquet(path)
    return observation.get
