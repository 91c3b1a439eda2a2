"""Job outputs and stages. Each folder is written atomically and is never overwritten."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from linkloom.storage.files import Folder, OwnFolder


def write_lines(df: DataFrame, line_col: Column | str, path: Folder | str) -> None:
    """Write ``line_col`` as text files with one line per row."""
    Folder(df.sparkSession, path).publish(df.select(line_col).write.text)


def write_table(df: DataFrame, path: Folder | str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    Folder(df.sparkSession, path).publish(df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def read_or_build_stage(folder: Folder, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table in ``folder``, building it first unless a previous attempt completed it."""
    if folder.exists():
        return folder.spark.read.parquet(folder.path)
    return write_table(build(), folder)


@dataclass(frozen=True)
class StageRunner:
    """Runs a job's resumable stages. ``on_finished`` is called with each stage name, whether built or reused."""

    folder: Folder
    on_finished: Callable[[str], None]
    _built: dict[str, OwnFolder] = field(default_factory=dict, init=False)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the stage's output, building it first unless a previous attempt completed it."""
        folder = self.folder / name
        reader = self.folder.spark.read
        # An empty partitioned table has no files to infer the schema from.
        if partition_by or not folder.exists():
            df = build()
            reader = reader.schema(df.schema)
        if not folder.exists():
            self._built[name] = folder.publish(
                df.write.partitionBy(*partition_by).parquet
            )
        self.on_finished(name)
        return reader.parquet(folder.path)

    def store(
        self, name: str, partition_by: Sequence[str] = ()
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that persists a DataFrame as the named stage."""
        return lambda df: self.table(name, lambda: df, partition_by)

    def keep_only(self, stage_name: str) -> None:
        """Delete all stages built by this run except ``stage_name``. Stages from earlier, interrupted runs are kept."""
        for name in self._built.keys() - {stage_name}:
            self._built.pop(name).discard()


def append_batch(df: DataFrame, table: Folder, batch_id: str) -> None:
    """Write ``df`` to a Parquet table as the partition for ``batch_id``, unless that partition already exists."""
    partition = table / f"batch={batch_id}"
    if not partition.exists():
        partition.publish(df.write.parquet)


def read_subfolders(folder: Folder, names: Sequence[str], schema: str) -> DataFrame:
    """Read the named Parquet subfolders, or return an empty DataFrame if ``names`` is empty."""
    if not names:
        return folder.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return folder.spark.read.schema(schema).parquet(
        *(f"{folder}/{name}" for name in names), recursiveFileLookup=True
    )


def read_batches(table: Folder, schema: str) -> DataFrame:
    """Read all partitions written by ``append_batch``."""
    return read_subfolders(table, table.children(), schema)
