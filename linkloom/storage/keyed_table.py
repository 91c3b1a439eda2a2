"""A Parquet table that supports batched upserts and deletes."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linkloom.operators.joins import semi_join_filter, skew_join, get_shuffle_partitions
from linkloom.storage.files import Folder, OwnFolder
from linkloom.storage.outputs import read_subfolders
from linkloom.storage.scratch import materialize, scratch_scope

_BASE = "base"
_MERGED = "merged"
_BATCH = "batch-"
_BUCKET_COLUMN = "key_bucket"
_BUCKET_BYTES = 128 * 2**20


class _Version(NamedTuple):
    """Metadata for a table folder, which covers versions ``since`` through ``number``."""

    number: int
    since: int
    buckets: int
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> "_Version":
        *numbers, label = folder_name.split("-", 3)
        return cls(*map(int, numbers), label)

    def __str__(self) -> str:
        return f"{self.number:09d}-{self.since:09d}-{self.buckets}-{self.label}"


class KeyedTable:
    """A merge-on-read table stored as a base snapshot plus a few delta folders.

    Rows are hash-bucketed on the first key column and sorted by key. A batch reads only the buckets that
    contain its keys and writes only its own rows. Its folder is committed atomically and named after the batch
    ID, so a restarted job can tell which batches it has applied. Keys need not be unique. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        max_change_folders: int = 16,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.max_change_folders = max_change_folders
        self._struct = StructType.fromDDL(schema)
        self._written: dict[_Version, OwnFolder] = {}

    @classmethod
    def fixed(cls, folder: Folder, df: DataFrame, *keys: str) -> "KeyedTable":
        """Return a static lookup table, creating it from ``df`` unless it already exists."""
        table = cls(
            folder, ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes), keys
        )
        if not table.exists():
            table.create(df)
        return table

    def exists(self) -> bool:
        return bool(self._versions())

    def has_batch(self, batch_id: str) -> bool:
        label = _BATCH + batch_id
        return self._receipt(label).exists() or any(
            version.label == label for version in self._versions()
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, with about one bucket per shuffle partition. Otherwise the table starts empty."""
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds a table")
        self._publish(
            self._conform(df), _BASE, get_shuffle_partitions(self.folder.spark)
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``keys_df`` on all of its columns.

        ``keys_df`` must include the first key column and is evaluated more than once. Later batches don't
        affect the returned DataFrame, which stays readable until the table has been compacted twice.
        """
        active = self._live()
        bucket_ids = None if keys_df is None else self._touched(keys_df, active)
        filter_by_keys = (
            (lambda df: df) if keys_df is None else semi_join_filter(keys_df.distinct())
        )
        base = [v for v in active if v.label == _BASE]
        deltas = [v for v in active if v.label != _BASE]
        base_df = filter_by_keys(self._scan(base, self.schema, bucket_ids))
        if not deltas:
            return self._conform(base_df)
        changes = filter_by_keys(self._changes(deltas, bucket_ids))
        unchanged = skew_join(
            base_df, changes.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        upserts = (self._newest(changes) if len(deltas) > 1 else changes).filter(
            ~col("_removed")
        )
        return self._conform(unchanged).union(self._conform(upserts))

    def read_original(self) -> DataFrame:
        """Return the initial snapshot that the table was created with."""
        return self._scan(
            [version for version in self._versions() if _is_base_version(version)],
            self.schema,
        )

    def replace(
        self, batch_id: str, df: DataFrame, cleared_keys: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df`` and delete keys only in ``cleared_keys``. Idempotent per batch ID."""
        if self.has_batch(batch_id):
            return
        changes = self._conform(df).withColumn("_removed", lit(False))
        if cleared_keys is not None:
            tombstones = cleared_keys.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._publish(
            changes.withColumn("_version", lit(self._next_number())), _BATCH + batch_id
        )
        active = self._live()
        if sum(version.label != _BASE for version in active) >= self.max_change_folders:
            self._merge_newest(active)

    def add(
        self,
        batch_id: str,
        counts: DataFrame,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        """Add ``counts`` (one row per key) to the stored totals. ``combine`` overrides the default sum per column."""
        if self.has_batch(batch_id):
            return
        with scratch_scope():
            if self.exists():
                counts, value_cols = materialize(counts), [
                    name for name in counts.columns if name not in self.keys
                ]
                grouped = counts.unionByName(
                    self.read(counts.select(*self.keys))
                ).groupBy(*self.keys)
                counts = grouped.agg(
                    *(
                        (combine or {}).get(name, F.sum)(name).alias(name)
                        for name in value_cols
                    )
                )
            self.replace(batch_id, counts)

    def compact(self) -> None:
        """Write a new base snapshot that supersedes all existing folders."""
        self._supersede(self._live(), self.read(), _BASE)

    def superseded(self) -> list[Folder]:
        """Return obsolete folders that are safe to delete. A run only cleans up the ones it wrote itself."""
        active = self._live()
        return [
            self.folder / str(v)
            for v in self._versions()
            if v not in active and not _is_base_version(v)
        ]

    def _merge_newest(self, active: list[_Version]) -> None:
        """Compact the newer half of the deltas, adding older folders while each is no larger than the total so far.

        A large folder is therefore rewritten only after at least as many bytes have been written after it.
        """
        sizes = [self._size(version) for version in active]
        merge_count = max(2, self.max_change_folders // 2)
        while merge_count < len(active) and sizes[-merge_count - 1] <= sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        if merge_count >= len(active):
            self.compact()
        else:
            self._supersede(
                active[-merge_count:],
                self._newest(self._changes(active[-merge_count:])),
                _MERGED,
            )

    def _supersede(self, versions: list[_Version], df: DataFrame, label: str) -> None:
        active = self._live()
        expired = [
            version
            for version in self._written
            if version not in active and not _is_base_version(version)
        ]
        for version in versions:
            if version.label.startswith(_BATCH):
                self._receipt(version.label).create()
        num_buckets = ceil(sum(map(self._size, versions)) / _BUCKET_BYTES)
        self._publish(
            df,
            label,
            num_buckets,
            min((version.since for version in versions), default=None),
        )
        for version in expired:
            self._written.pop(version).discard()

    def _publish(
        self, df: DataFrame, label: str, num_buckets: int = 1, since: int | None = None
    ) -> None:
        # Round up to a power of two, so a key's bucket in the folder with the most buckets determines all its others.
        number = self._next_number()
        num_buckets = 1 << max(num_buckets - 1, 0).bit_length()
        version = _Version(
            number, number if since is None else since, num_buckets, label
        )
        writer = df.write
        if num_buckets > 1:
            bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", col(_BUCKET_COLUMN)
            )
            writer = bucketed.sortWithinPartitions(
                _BUCKET_COLUMN, *self.keys
            ).write.partitionBy(_BUCKET_COLUMN)
        self._written[version] = (self.folder / str(version)).publish(writer.parquet)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.keys[0]).cast(self._struct[self.keys[0]].dataType)),
            num_buckets,
        )

    def _touched(
        self, keys_df: DataFrame, versions: list[_Version]
    ) -> list[int] | None:
        """Collect the keys' bucket IDs at the highest bucket count, which also bounds the size of the result."""
        max_buckets = max((version.buckets for version in versions), default=1)
        return (
            keys_df.agg(collect_set(self._bucket(max_buckets))).first()[0]
            if max_buckets > 1
            else None
        )

    def _scan(
        self, versions: list[_Version], schema: str, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        subfolders = []
        for version in versions:
            if bucket_ids is None or version.buckets == 1:
                subfolders.append(str(version))
            else:
                paths = sorted(
                    {
                        f"{version}/{_BUCKET_COLUMN}={bucket % version.buckets}"
                        for bucket in bucket_ids
                    }
                )
                subfolders += [path for path in paths if (self.folder / path).exists()]
        return read_subfolders(self.folder, subfolders, schema)

    def _changes(
        self, versions: list[_Version], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        return self._scan(
            versions, f"{self.schema}, _removed boolean, _version int", bucket_ids
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return skew_join(changes, latest_versions, latest_versions.columns, "left_semi")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self._struct)

    def _versions(self) -> list[_Version]:
        return list(map(_Version.parse, self.folder.children()))

    def _live(self) -> list[_Version]:
        """Return the versions that have not been superseded, oldest first."""
        active = []
        for version in reversed(self._versions()):
            if not active or version.number < active[-1].since:
                active.append(version)
        return active[::-1]

    def _next_number(self) -> int:
        return max((version.number + 1 for version in self._versions()), default=0)

    def _size(self, version: _Version) -> int:
        return (self.folder / str(version)).size()

    def _receipt(self, label: str) -> Folder:
        """Return the commit marker that records a batch as applied after its folder is compacted and deleted."""
        return self.folder / f"_applied/{label}"


def _is_base_version(version: _Version) -> bool:
    return version.number == 0 and version.label == _BASE
