"""Intermediate results, materialized as Parquet on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linkloom.storage.files import Folder, TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(get_checkpoint_folder(spark), "scratch")
    folder.create_until_exit()
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they don't accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet to truncate their lineage, and reload them in ``spark`` or their own session.

    Unlike a checkpoint, the result gives the planner accurate size statistics and supports column pruning.
    """
    return _write_and_reload(rows, create_scratch_folder(spark or rows.sparkSession))


class IterationCheckpoint:
    """Checkpoints the state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self, rows: DataFrame):
        self._folder = create_scratch_folder(rows.sparkSession)
        self.rows = _write_and_reload(rows, self._folder)

    def advance(self, rows: DataFrame) -> None:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        self.rows = _write_and_reload(rows, self._folder)
        previous_folder.discard()
