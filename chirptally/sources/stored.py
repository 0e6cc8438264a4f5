"""Partitioned Parquet tables with idempotent, exactly-once writes per named load.

``foreachBatch`` and batch schedulers both provide *at-least-once* delivery. Each load is therefore
written to a staging directory and then renamed to the partition ``load=NAME``, unless it already
exists. Nothing is overwritten, and any Parquet reader can read the output. Like Spark's own
checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from chirptally.functions.times import HOUR, floor_to
from chirptally.sources.folders import OwnFolder, list_folder

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Load:
    """A write result: ``folders`` lists the load's directories, ``made`` those newly created."""

    folders: list[str]
    made: list[OwnFolder]


class StoredTable:
    """A single-writer, merge-on-read table stored under ``path``.

    ``merge`` combines rows from multiple loads, for example by summing counts or keeping the
    latest row per key. It must not depend on row order. Write cost thus depends only on the size
    of the load, not the size of the table. Without ``merge`` the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._merge = merge
        self._partition_by = list(partition_by)

    def add(self, df: DataFrame, load_id: int | str) -> Load:
        """Write ``df``, which must be pre-merged, skipping partitions that have ``load_id``."""
        staging_dir = OwnFolder(self.spark, self.path, "_incoming")
        folders = []
        created = []
        try:
            self._laid_out(df).write.partitionBy(*self._partition_by).parquet(
                staging_dir.path
            )
            for partition in self._partitions(staging_dir.path):
                folders.append(
                    f"{self.path}{partition}/load={_format_load_name(load_id)}"
                )
                if moved := staging_dir.move(folders[-1], partition):
                    created.append(moved)
        finally:
            staging_dir.remove()
        return Load(folders, created)

    def read(self) -> DataFrame:
        """Read the current table. Filters on the merge keys are pushed down to the files."""
        return self._merged(self._partitions(self.path))

    def read_load(self, load: Load | int | str) -> DataFrame:
        """Read the rows of a single load."""
        if isinstance(load, Load):
            return self._rows(load.folders)
        folders = self._load_folders(self._partitions(self.path))
        return self._rows(
            [
                path
                for path in folders
                if _parse_partition_value(path) == _format_load_name(load)
            ]
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the stored loads. Numeric IDs sort in numeric order."""
        return sorted(
            set(
                map(
                    _parse_partition_value,
                    self._load_folders(self._partitions(self.path)),
                )
            )
        )

    def next_load(self) -> int:
        """Return the highest numeric load ID plus one, or 0 if there is none."""
        return max(
            (int(load_name) + 1 for load_name in self.loads() if load_name.isdigit()),
            default=0,
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _partitions(self, root: str) -> list[str]:
        """List leaf partitions under ``root``, like ``/a=1/b=2``, or ``[""]`` if unpartitioned."""
        partitions = [""]
        for column in self._partition_by:
            children = (
                (parent, name)
                for parent in partitions
                for name in list_folder(self.spark, root + parent)
            )
            partitions = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        return partitions

    def _load_folders(self, partitions: Iterable[str]) -> list[str]:
        return [
            f"{self.path}{partition}/{name}"
            for partition in partitions
            for name in list_folder(self.spark, self.path + partition)
            if name.startswith("load=")
        ]

    def _merged(self, partitions: Iterable[str]) -> DataFrame:
        folders = self._load_folders(partitions)
        df = self._rows(folders)
        has_multiple_loads = len(set(map(_parse_partition_value, folders))) > 1
        return self._merge(df) if self._merge and has_multiple_loads else df

    def _rows(self, folders: list[str]) -> DataFrame:
        options = {"basePath": self.path} if folders else {}
        df = self.spark.read.load(folders, "parquet", self.schema, **options)
        return df.select(*self.schema.names)


class TimePartitionedTable(StoredTable):
    """A table partitioned as ``period=START`` by ``clock``, a number that increases with time.

    A job that reads only the partitions affected by a batch does no more work as the table grows.
    Rows within each file are sorted by ``sort_by``, which enables data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        clock: Column | str = "window_start",
        sort_by: str = "window_start",
        period: int = HOUR,
    ) -> None:
        super().__init__(spark, path, schema, merge, ["period"])
        self.period_start = floor_to(clock, period)
        self._sort_by = sort_by
        self._period = period

    def periods(self, load: Load | None = None) -> list[int]:
        """Return the sorted starts of the non-empty periods in the table, or in ``load``."""
        if load is None:
            return sorted(
                int(_parse_partition_value(path))
                for path in self._partitions(self.path)
            )
        return sorted(
            int(_parse_partition_value(path.rpartition("/")[0]))
            for path in load.folders
        )

    def read_spans(self, ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Read all rows of the periods that overlap any inclusive ``(lower, upper)`` range."""
        period_starts = {
            start
            for lower, upper in ranges
            for start in range(lower - lower % self._period, upper + 1, self._period)
        }
        return self._merged(f"/period={start}" for start in sorted(period_starts))

    def spans_of(
        self, df: DataFrame, column: str = "window_start"
    ) -> list[tuple[int, int]]:
        """Return the ``(min, max)`` of ``column`` for each period present in ``df``."""
        bounds = df.groupBy(self.period_start).agg(F.min(column), F.max(column))
        return sorted((lower, upper) for _, lower, upper in bounds.collect())

    def _laid_out(self, df: DataFrame) -> DataFrame:
        with_period = df.to(self.schema).withColumn("period", self.period_start)
        return with_period.sortWithinPartitions("period", self._sort_by)


def in_any_range(
    ranges: Iterable[tuple[int, int]], column: str = "window_start"
) -> Column:
    """Build a predicate that checks whether ``column`` is in any of the inclusive ``ranges``."""
    merged: list[list[int]] = []
    for lower, upper in sorted(ranges):
        if merged and lower <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], upper)
        else:
            merged.append([lower, upper])
    predicates = [
        f"{column} >= {lower} AND {column} <= {upper}" for lower, upper in merged
    ] or ["false"]
    # Build a balanced tree, since a long chain of ORs would overflow the planner's stack.
    while len(predicates) > 1:
        predicates = [
            f"({' OR '.join(predicates[i : i + 2])})"
            for i in range(0, len(predicates), 2)
        ]
    return expr(predicates[0])


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function for count tables that sums all other columns by ``keys``."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return merge


def _format_load_name(load_id: int | str) -> str:
    return f"{load_id:010d}" if isinstance(load_id, int) else load_id


def _parse_partition_value(partition: str) -> str:
    return partition.rpartition("=")[2]
