"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from smeltery.functions.sql import named_columns
from smeltery.sources import folders

_OWNING_WORKSPACE: ContextVar[str | None] = ContextVar("owning_workspace", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


class Snapshot(NamedTuple):
    """A materialized DataFrame with its path and the row count observed during the write."""

    rows: DataFrame
    counted: int
    path: str


class Workspace:
    """A uniquely named scratch directory. The library only deletes paths within a workspace.

    When used as a context manager, it is removed on exit. Otherwise it is kept until an enclosing
    :func:`owning_workspace` exits, because DataFrames returned to the caller still read from it.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        parent = parent or _OWNING_WORKSPACE.get() or f"{shared_folder(spark)}/smeltery"
        self._path = f"{parent}/{label}-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The path of the workspace directory."""
        return self._path

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.remove(self.path)

    def save(self, df: DataFrame, counting: str = "true") -> Snapshot:
        """Materialize ``df`` to truncate its lineage, and count the rows matching ``counting``."""
        path = f"{self.path}/{uuid4().hex}"
        observation = Observation()
        df.observe(
            observation, *named_columns(rows=f"count_if({counting})")
        ).write.parquet(path)
        return Snapshot(
            self._spark.read.schema(df.schema).parquet(path),
            observation.get["rows"],
            path,
        )

    def remove(self, path: str) -> None:
        """Recursively delete a path, raising if it is outside this workspace."""
        if not folders.contains_path(self._spark, self.path, path):
            raise PermissionError(
                f"{path} was not created by this run, so it is not removed"
            )
        file_system, jvm_path = folders.hadoop_path(self._spark, path)
        if not file_system.delete(jvm_path, True) and file_system.exists(jvm_path):
            raise OSError(f"could not remove {path}")


@contextmanager
def owning_workspace(spark: SparkSession, label: str = "run") -> Iterator[Workspace]:
    """Yield a parent workspace for all scratch data created in the block, and delete it on exit.

    Write or collect results inside the block, since its DataFrames may read from the workspace.
    """
    with Workspace(spark, label) as workspace:
        token = _OWNING_WORKSPACE.set(workspace.path)
        try:
            yield workspace
        finally:
            _OWNING_WORKSPACE.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage so plans can reuse it without recomputing it."""
    return Workspace(df.sparkSession, label).save(df).rows
