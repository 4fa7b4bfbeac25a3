"""Parquet tables with atomic commits. Each supports one writer at a time and any number of readers.

Each write commits a version containing only its own rows, plus a manifest of the table's active versions. Recent
versions of similar size are compacted together, so each row is rewritten only a few times and readers open few
folders. Versions not listed in the latest manifest can be expired.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import constant_table
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import latest_per_key
from holdfast.sources.folders import (
    VERSION,
    latest_version_folder,
    new_version,
    read_json,
    size_in_bytes,
    version_folder,
    parse_version_number,
    write_json,
)

MERGE_AT = 8

_PARTS = "_parts.json"
_MAX_NAMED_PARTITIONS = 1_000


@dataclass(frozen=True)
class _StoredTable(ABC):
    spark: SparkSession
    root: str
    schema: str

    def parts(self) -> dict[int, int]:
        """Return the table's active versions, oldest first, mapped to their sizes in bytes."""
        try:
            manifest = read_json(
                self.spark, f"{latest_version_folder(self.spark, self.root)}/{_PARTS}"
            )
        except FileNotFoundError:
            return {}
        return {int(version): size for version, size in manifest.items()}

    def exists(self) -> bool:
        return bool(self.parts())

    def compact(self) -> None:
        """Compact the whole table into one version."""
        self._commit(self._merged(list(self.parts())), {})

    @abstractmethod
    def _merged(self, versions: Sequence[int]) -> DataFrame:
        """Return the merged rows that can replace the given consecutive versions."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _rows_of(self, versions: Sequence[int]) -> DataFrame:
        versioned_schema = f"{self.schema}, {VERSION} int"
        if not versions:
            return constant_table(self.spark, [], versioned_schema).limit(0)
        folders = [version_folder(self.root, version) for version in versions]
        return (
            self.spark.read.schema(versioned_schema)
            .option("basePath", self.root)
            .parquet(*folders)
        )

    def _commit(self, df: DataFrame, retained_parts: dict[int, int]) -> dict[int, int]:
        with new_version(self.spark, self.root) as folder:
            self._writer(df).mode("append").parquet(folder)
            parts = retained_parts | {
                parse_version_number(folder): size_in_bytes(self.spark, folder)
            }
            write_json(self.spark, f"{folder}/{_PARTS}", parts)
        return parts

    def _add(self, df: DataFrame) -> None:
        versions, sizes = zip(*self._commit(df, self.parts()).items())
        for start in range(len(sizes) - MERGE_AT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._commit(
                    self._merged(versions[start:]), dict(zip(versions[:start], sizes))
                )
                return


@dataclass(frozen=True)
class AppendTable(_StoredTable):
    """An append-only table partitioned by ``partition_by``, which must be the schema's last column."""

    partition_by: str

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._rows_of(list(self.parts())).drop(VERSION)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> list[object] | None:
        """Return the distinct partition values in ``df``, or None (all partitions) if there are too many to list."""
        partition_rows = (
            df.select(self.partition_by).distinct().take(_MAX_NAMED_PARTITIONS + 1)
        )
        return (
            [row[0] for row in partition_rows]
            if len(partition_rows) <= _MAX_NAMED_PARTITIONS
            else None
        )

    def unseen(
        self, df: DataFrame, id_col: str, partitions: Sequence[object] | None = None
    ) -> DataFrame:
        """Return the rows whose ``id_col`` value is not yet stored, checking only the given partitions."""
        if not self.exists():
            return df
        # Duplicates are rare, so join on the IDs first to avoid shuffling full rows.
        existing_ids_df = (
            self.read(partitions)
            .select(id_col)
            .join(df.select(id_col).distinct(), id_col, "semi")
        )
        return lookup_join(df, existing_ids_df, id_col, F.struct(*df.columns), "anti")

    def append(self, df: DataFrame) -> None:
        self._add(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.partition_by)

    def _merged(self, versions: Sequence[int]) -> DataFrame:
        return (
            self._rows_of(versions).drop(VERSION).hint("rebalance", self.partition_by)
        )


@dataclass(frozen=True)
class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key. Upserts only write; keys are deduplicated on read or compaction.

    If ``newer_by`` is set, the row that sorts last by those columns wins; otherwise the last write wins.
    """

    key: Sequence[str]
    newer_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._merged(list(self.parts()))

    def read_unsettled(self) -> DataFrame:
        """Read without deduplicating. May include superseded rows, so callers must select the latest themselves."""
        return self._rows_of(list(self.parts())).drop(VERSION)

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, whose keys must be unique. Do nothing if the table already exists."""
        if not self.exists():
            self._add(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. Without ``newer_by``, the keys in ``df`` must be unique."""
        self._add(latest_per_key(df, self.key, self.newer_by) if self.newer_by else df)

    def _merged(self, versions: Sequence[int]) -> DataFrame:
        base_df = self._rows_of(versions[:1])
        delta_df = self._rows_of(versions[1:])
        key_cols = list(self.key)
        if len(versions) <= 1:
            return base_df.drop(VERSION)
        # The base version is usually the largest, and it is not shuffled if the changed keys can be broadcast.
        candidates_df = base_df.join(delta_df, key_cols, "semi").unionByName(delta_df)
        latest_df = latest_per_key(candidates_df, key_cols, [*self.newer_by, VERSION])
        return (
            base_df.join(delta_df, key_cols, "anti")
            .unionByName(latest_df)
            .select(*base_df.drop(VERSION).columns)
        )
