"""Versioned Parquet tables that support full overwrites, partial overwrites and upserts.

Plain Parquet has no update or delete, so each commit writes the affected partitions to a new
folder and then atomically points the table at it. A commit can include *commit markers*
(``marks``), such as a batch number, which are published with the data. A restarted job checks its
markers to determine whether the write was committed. A table supports one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetflow.functions.clock import PeriodRange
from fleetflow.functions.columns import integer_divide
from fleetflow.session import (
    estimate_size_bytes,
    repartition_for_parallelism,
    unsorted_writes,
)
from fleetflow.sources import catalog, files
from fleetflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

CommitMarkers = Mapping[str, str]
# Maps each partition value, as it appears in the folder name, to the partition's subfolder.
PartitionFolders = dict[str, str]

WHOLE_MONTH_BYTES = 4 * 1024**2
SMALL_HISTORY_THRESHOLD_BYTES = 128 * 1024**2
_PERIODS_PER_DAY, _PERIODS_PER_MONTH = 100, 10_000
# Null periods and those outside the years 0 to 9999 are clamped to the first or last month.
_FIRST_MONTH, _LAST_MONTH = 0, 999_999
_SINGLE_PARTITION_ID = "0"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``key`` partitions by that column. ``period``, a column or SQL expression, partitions by month
    as ``period_month``. Frequently updated tables also set ``by_day`` to partition by
    ``period_day``, which is yyyyMM00 until a month exceeds ``WHOLE_MONTH_BYTES`` and yyyyMMdd
    afterwards. This limits write amplification from late-arriving rows without creating many small
    files for sparse years.
    """

    name: str
    schema: str
    period: str | None = None
    by_day: bool = False
    key: str | None = None
    # Disable for data that is too large to shuffle; the caller must then cluster it before writing.
    rebalanced: bool = True
    # Enable to record per-partition row counts on write.
    counted: bool = False

    @property
    def partition_column(self) -> str | None:
        if self.period:
            return "period_day" if self.by_day else "period_month"
        return self.key


class StoredTable:
    """A table of Snappy-compressed Parquet files, registered in the catalog as ``name``."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str, location: str):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.versions = VersionedFolder(spark, location)
        self._schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        return self.versions.latest().number > 0

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of all or some partitions at ``version`` (default: latest)."""
        folders = _get_partition_folders(
            self.versions.latest() if version is None else self.versions.get(version)
        )
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self._scan([folders[partition] for partition in sorted(selected)])

    def read_listed_periods(self, periods_df: DataFrame) -> DataFrame:
        """Read the rows for the periods in ``periods_df``, pruning all other partitions."""
        return self.read(self._partitions_of(periods_df)).join(
            periods_df, self.spec.period, "semi"
        )

    def partitions(self) -> set[str]:
        return set(_get_partition_folders(self.versions.latest()))

    def row_counts(self) -> dict[str, int]:
        """Return per-partition row counts of a ``counted`` table without scanning its data."""
        version = self.versions.latest()
        return {
            partition: version.record["rows"][partition]
            for partition in _get_partition_folders(version)
        }

    def version_mark(self) -> dict[str, str]:
        """Return the commit marker that downstream tables use to record this table's version."""
        return {self.spec.name: str(self.versions.latest().number)}

    def version_in(self, downstream: Self) -> int:
        """Return the version of this table recorded by ``downstream``, or 0 if there is none."""
        return int(downstream.marks().get(self.spec.name, 0))

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions that were added, replaced or removed after ``version``."""
        previous = _get_partition_folders(self.versions.get(version))
        current = _get_partition_folders(self.versions.latest())
        return {partition for partition, _ in previous.items() ^ current.items()}

    def marks(self) -> CommitMarkers:
        return _get_commit_markers(self.versions.latest())

    def is_done(self, marks: CommitMarkers) -> bool:
        """Return whether a write with these commit markers has been committed.

        If so, also sync the catalog, since the job may have stopped before updating it.
        """
        is_committed = self.exists() and marks.items() <= self.marks().items()
        if is_committed:
            self.register()
        return is_committed

    def overwrite(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Replace all rows and commit markers, matching columns by name and casting to schema."""
        self._publish(self.versions.latest(), {}, df, marks or {})

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self.overwrite(self._scan([]))

    def add(
        self,
        increments_df: DataFrame,
        measures: Sequence[str],
        marks: CommitMarkers | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert ``increments_df``, summing ``measures`` for rows that match on all other columns.

        Only the periods in ``increments_df`` are re-aggregated, and the results are filtered by
        ``keep``. ``increments_df`` is evaluated several times, so checkpoint it if it is expensive.
        """
        key_columns = [name for name in self._schema.names if name not in measures]
        periods_df = increments_df.select(self.spec.period).distinct()

        def merge_increments(existing_df: DataFrame) -> DataFrame:
            totals_df = (
                existing_df.join(periods_df, self.spec.period, "semi")
                .unionByName(self._conformed(increments_df))
                .groupBy(*key_columns)
                .agg(*(F.sum(name).alias(name) for name in measures))
                .filter(F.lit(True) if keep is None else keep)
            )
            return existing_df.join(periods_df, self.spec.period, "anti").unionByName(
                totals_df
            )

        self._rewrite(self._partitions_of(increments_df), merge_increments, marks)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, whose rows must belong to those partitions."""
        self._rewrite(partitions, lambda _: df, marks)

    def replace_periods(
        self, periods: PeriodRange, df: DataFrame, marks: CommitMarkers | None = None
    ) -> None:
        """Overwrite the range ``periods`` with the rows of ``df`` that fall within it.

        Existing rows outside the range or with a null period are preserved.
        """
        in_range = periods.contains(self.spec.period).eqNullSafe(True)
        new_df = self._conformed(df).filter(in_range)
        first_month, last_month = (
            min(max(period // _PERIODS_PER_MONTH, _FIRST_MONTH), _LAST_MONTH)
            for period in (periods.first, periods.last)
        )
        days = range(
            periods.first // _PERIODS_PER_DAY, periods.last // _PERIODS_PER_DAY + 1
        )

        def overlaps(partition: str) -> bool:
            month, day = divmod(int(partition), 100 if self.spec.by_day else 1)
            return int(partition) in days if day else first_month <= month <= last_month

        affected = list(
            filter(overlaps, _get_partition_folders(self.versions.latest()))
        )
        self._rewrite(
            affected,
            lambda existing_df: existing_df.filter(~in_range).unionByName(new_df),
            marks,
        )

    def replace_listed_periods(
        self, periods_df: DataFrame, df: DataFrame, marks: CommitMarkers | None = None
    ) -> None:
        """Overwrite the periods in ``periods_df`` with ``df``, whose rows must belong to them.

        ``periods_df`` must contain only the columns that define the period. Matching is null-safe.
        """
        join_key = F.struct(*periods_df.columns)
        period_keys_df = periods_df.select(join_key.alias("listed"))

        def replace_rows(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(
                period_keys_df, join_key == F.col("listed"), "anti"
            )
            return retained_df.unionByName(self._conformed(df))

        self._rewrite(self._partitions_of(periods_df), replace_rows, marks)

    def register(self) -> None:
        """Point the catalog entry at the current files."""
        self._register(_get_partition_folders(self.versions.latest()))

    def unused_folders(self, retained_versions: Collection[int] = ()) -> list[str]:
        """List superseded and uncommitted folders for a retention job to delete between writes."""
        column = self.spec.partition_column
        pattern = f"data-*/{column}=*" if column else "data-*"
        versions = [self.versions.latest(), *map(self.versions.get, retained_versions)]
        in_use = {
            self.versions.path(path)
            for version in versions
            for path in _get_partition_folders(version).values()
        }
        all_folders = files.glob_paths(self.spark, self.versions.path(pattern))
        return [folder for folder in all_folders if folder not in in_use]

    def _rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        marks: CommitMarkers | None,
    ) -> None:
        base = self.versions.latest()
        folders = _get_partition_folders(base)
        affected = {
            name: folder for name, folder in folders.items() if name in partitions
        }
        retained = {
            name: folder for name, folder in folders.items() if name not in partitions
        }
        split_months = self._split_months(folders)
        if self.spec.by_day:
            split_months |= {
                int(name) // 100
                for name, folder in affected.items()
                if files.size(self.spark, self.versions.path(folder))
                > WHOLE_MONTH_BYTES
            }
        df = transform(self._scan(list(affected.values())))
        self._publish(
            base,
            retained,
            df,
            {**_get_commit_markers(base), **(marks or {})},
            split_months,
        )

    def _write(
        self, df: DataFrame, split_months: Collection[int] = ()
    ) -> PartitionFolders:
        """Write ``df`` to a new subfolder and return the folder of each partition written."""
        subfolder = self.versions.new_subfolder()
        column = self.spec.partition_column
        path = self.versions.path(subfolder)
        df = self._conformed(df)
        if self.spec.period:
            df = df.withColumn(column, self._partition(split_months))
        if self.spec.period and self.spec.rebalanced:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            # For a small history it would coalesce all months into one task, writing them serially.
            is_small = (
                not self.spec.by_day
                and estimate_size_bytes(df) <= SMALL_HISTORY_THRESHOLD_BYTES
            )
            df = (
                repartition_for_parallelism(df, column)
                if is_small
                else df.hint("rebalance", column)
            )
        with unsorted_writes(df.sparkSession):
            df.write.parquet(path, partitionBy=column, compression="snappy")
        if not column:
            return {_SINGLE_PARTITION_ID: subfolder}
        partition_paths = files.glob_paths(self.spark, f"{path}/{column}=*")
        partition_values = (folder.rpartition("=")[2] for folder in partition_paths)
        return {value: f"{subfolder}/{column}={value}" for value in partition_values}

    def _publish(
        self,
        base: Version,
        retained: PartitionFolders,
        df: DataFrame,
        marks: CommitMarkers,
        split_months: Collection[int] = (),
    ) -> None:
        """Write ``df`` and commit it with the ``retained`` partitions as a new table version."""
        observation = Observation()
        if self.spec.counted:
            df = self._conformed(df).observe(observation, F.count("*").alias("rows"))
        written = self._write(df, split_months)
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"A change to {self.name} strays into the partitions {conflicts}"
            )

        record = {"folders": retained | written, "marks": dict(marks)}
        if self.spec.counted:
            record["rows"] = {name: base.record["rows"][name] for name in retained}
            record["rows"] |= self._count_written(
                written, observation.get.get("rows", 0)
            )
        version = self.versions.publish(record, after=base)
        is_append = retained and retained == _get_partition_folders(base)
        append_args = (
            self.spec.partition_column,
            self._paths(retained),
            self._paths(written),
        )
        if not (
            is_append and catalog.append_partitions(self.spark, self.name, *append_args)
        ):
            self._register(retained | written)
        log.info("Published version %d of %s", version.number, self.name)
        if self.spec.counted:
            log.info("Stored %d rows in %s", sum(record["rows"].values()), self.name)

    def _count_written(
        self, written: PartitionFolders, observed_count: int
    ) -> dict[str, int]:
        """Return the row count of each written partition.

        An ``Observation`` cannot group, so multiple partitions are counted by scanning their files.
        """
        if len(written) <= 1:
            return dict.fromkeys(written, observed_count)
        written_df = self._files(written.values())
        counts = dict(written_df.groupBy(_partition_from_file_path()).count().collect())
        if sum(counts.values()) != observed_count:
            raise RuntimeError(
                f"The new files of {self.name} do not hold its {observed_count} new rows"
            )
        return counts

    def _register(self, folders: PartitionFolders) -> None:
        paths = self._paths(folders)
        column = self.spec.partition_column
        schema = self.spec.schema
        if column:
            schema += f", {column} int" if self.spec.period else ""
            root = self.versions.location
            catalog.register_partitions(
                self.spark, self.name, root, schema, column, paths
            )
        else:
            folder = paths[_SINGLE_PARTITION_ID]
            catalog.register_folder(self.spark, self.name, folder, schema, replace=True)

    def _paths(self, folders: PartitionFolders) -> dict[str, str]:
        return {name: self.versions.path(folder) for name, folder in folders.items()}

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self._schema).limit(0)
        df, key = self._files(folders), self.spec.key
        if not key:
            return df
        # The key is stored only in folder names, and partition discovery needs a single base path.
        return df.withColumn(
            key, _partition_from_file_path().cast(self._schema[key].dataType)
        )

    def _files(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *map(self.versions.path, folders)
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self._schema
        )
        return df.selectExpr(*casts)

    def _partitions_of(self, df: DataFrame) -> set[str]:
        partition_expr = self._partition(
            self._split_months(_get_partition_folders(self.versions.latest()))
        )
        return {
            str(value) for (value,) in df.select(partition_expr).distinct().collect()
        }

    def _split_months(self, folders: PartitionFolders) -> set[int]:
        return {
            int(name) // 100 for name in folders if self.spec.by_day and int(name) % 100
        }

    def _partition(self, split_months: Collection[int]) -> Column:
        period = F.expr(self.spec.period)
        raw_month = integer_divide(period, _PERIODS_PER_MONTH)
        month = F.least(F.greatest(raw_month, F.lit(_FIRST_MONTH)), F.lit(_LAST_MONTH))
        if not self.spec.by_day:
            return month
        is_split = raw_month.isin(list(split_months)) & (month > _FIRST_MONTH)
        return F.when(is_split, integer_divide(period, _PERIODS_PER_DAY)).otherwise(
            month * 100
        )


def _partition_from_file_path() -> Column:
    return F.substring_index(F.substring_index("_metadata.file_path", "=", -1), "/", 1)


def _get_partition_folders(version: Version) -> PartitionFolders:
    return version.record.get("folders", {})


def _get_commit_markers(version: Version) -> CommitMarkers:
    return version.record.get("marks", {})
