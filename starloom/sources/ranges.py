"""Tables partitioned by ID range, so that a batch reads and rewrites only the partitions it affects.

The source assigns IDs in ascending order. New rows therefore land in the last one or two partitions, and updating an
old row rewrites a single partition, regardless of how much history the table holds.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    lit,
    shiftright,
    xxhash64,
)

from starloom.operators.joins import prune_history, key_range_aggregates
from starloom.operators.keys import generate_unique_key
from starloom.sources import files
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    measure,
    observe_metrics,
    materialise_to_parquet,
)
from starloom.sources.tables import APPEND, REVISE, Table, cast_to_schema

IDS_PER_RANGE = 1 << 20
# A partition is compacted once its rows are spread across this many folders.
MAX_FOLDERS_PER_RANGE = 8

_HIGHEST = "_HIGHEST"
_MAX_PUSHED_INTERVALS = 32


@dataclass(frozen=True, kw_only=True)
class RangePartitionedTable(Table):
    """A table partitioned by `range_by` divided by `ids_per_range`, a power of two. Null IDs are treated as 0.

    `serial` names a surrogate key column. Each write records its high-water mark, so looking it up needs no scan and
    the keys of deleted rows are never reused. Files are sorted by `sort_by`, defaulting to `range_by`.
    """

    range_by: str
    ids_per_range: int = IDS_PER_RANGE
    serial: str | None = None
    sort_by: tuple[str, ...] = ()

    def __post_init__(self):
        if self.ids_per_range < 1 or self.ids_per_range.bit_count() != 1:
            raise ValueError(
                f"ids_per_range must be a power of two, not {self.ids_per_range}"
            )

    def read(self, through: int | None = None) -> DataFrame:
        return self._read_ranges(None, through)

    def read_around(self, keys_df: DataFrame, through: int | None = None) -> DataFrame:
        """Read the partitions that cover the IDs in `keys_df`. No other partition folder is opened."""
        return self._read_ranges(
            self._ranges_of(keys_df) if self.exists(through) else (), through
        )

    def read_near(
        self, keys_df: DataFrame, column: str, through: int | None = None
    ) -> DataFrame:
        """Read the partitions that cover the IDs in `keys_df`, then filter on `column` with `prune_history`."""
        if not self.exists(through):
            return self.read(through)
        # Collect the column's key range in the same pass that finds the partitions.
        observed_df, stats = observe_metrics(
            keys_df.select(sorted({self.range_by, column})),
            *key_range_aggregates(column),
        )
        candidates_df = self.read_around(observed_df, through)
        return prune_history(candidates_df, keys_df, column, list(stats.get.values()))

    def is_around(self, keys_df: DataFrame) -> Column:
        """Return a predicate matching rows in the partitions that cover the IDs in `keys_df`."""
        return self._within(self._ranges_of(keys_df))

    def append_numbered(self, df: DataFrame, batch: int) -> None:
        """Append rows, assigning new surrogate keys above the high-water mark of `serial`."""
        self._publish(
            batch, APPEND, lambda folder: self._save(df, folder, numbered=True)
        )

    def revise(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: int,
    ) -> None:
        """Rewrite the partitions that cover `keys_df` using `transform`. Nothing is written if `keys_df` is empty."""
        if not self.has_reached(batch, REVISE):
            self._revise(self._ranges_of(keys_df), transform, batch)

    def revise_to(self, df: DataFrame, batch: int) -> None:
        """Replace the table's contents with `df`, rewriting only the partitions that differ.

        A row count or checksum mismatch proves that a partition differs. The remaining partitions are compared row
        by row. `df` is evaluated several times.
        """
        if self.has_reached(batch, REVISE):
            return
        df, columns = cast_to_schema(df, self.schema), self.schema.names
        signed_df = (
            self.read()
            .withColumn("_sign", lit(-1))
            .union(df.withColumn("_sign", lit(1)))
        )
        count_differs = F.sum("_sign") != 0
        differs = count_differs | (bit_xor(xxhash64(*columns)) != 0)
        differs_by_range = dict(signed_df.groupBy(self._range).agg(differs).collect())
        changed = {
            range_id
            for range_id, is_different in differs_by_range.items()
            if is_different
        }
        if unverified := differs_by_range.keys() - changed:
            diff_df = (
                signed_df.filter(self._within(unverified))
                .groupBy(columns)
                .agg(count_differs.alias("_differs"))
            )
            changed |= self._ranges_of(
                materialise_to_parquet(
                    diff_df.filter("_differs").select(self.range_by), "differing-ids"
                )
            )
        self._revise(changed, lambda _: df.filter(self._within(changed)), batch)

    def compact(self, batch: int) -> None:
        """Compact partitions that appends have fragmented across many folders, as this batch's revision."""
        live = self._folders(None)[0]
        fragmented = {
            range_id
            for range_id, folders in live.items()
            if len(folders) >= MAX_FOLDERS_PER_RANGE
        }
        self._revise(fragmented, lambda df: df, batch)

    def highest(self, through: int | None = None) -> int:
        """Return the highest value of `serial` ever stored (its high-water mark), or 0 if there is none."""
        return self._highest(through) or 0

    def superseded(self, through: int) -> list[str]:
        return super().superseded(through) + sorted(self._folders(through)[1])

    @property
    def _partition(self) -> str:
        return f"range_of_{self.ids_per_range}"

    @property
    def _range(self) -> Column:
        return shiftright(
            coalesce(self.range_by, lit(0)).cast("long"),
            self.ids_per_range.bit_length() - 1,
        )

    @cached_property
    def _origin_summary(self) -> tuple[set[int], int | None]:
        """The origin table's range IDs and maximum `serial` value."""
        df = self._origin_rows.select(self._range, self.serial or self.range_by).toDF(
            "number", "serial"
        )
        range_ids, max_serial = measure(df, collect_set("number"), F.max("serial"))
        return set(range_ids), max_serial

    @cached_property
    def _known_ranges(self) -> dict[str, dict[int, str]]:
        """Cache of partition folder listings, keyed by the path of each published write."""
        return {}

    def _highest(self, through: int | None) -> int | None:
        latest_part = next(self._newest_first(through), None)
        if latest_part is None or not latest_part.batch:
            return latest_part and self._origin_summary[1]
        markers = files.glob_paths(self.spark, f"{latest_part.path}/{_HIGHEST}.*")
        return int(markers[0].rpartition(".")[2]) if markers else None

    def _ranges_of(self, df: DataFrame) -> set[int]:
        return set(
            measure(df.select(self._range.alias("number")), collect_set("number"))[0]
        )

    def _ranges_in(self, folder: str) -> dict[int, str]:
        paths_by_range = {}
        for path in files.glob_paths(self.spark, f"{folder}/[a-z]*"):
            partition_column, _, range_id = path.rpartition("/")[2].partition("=")
            if partition_column != self._partition:
                raise ValueError(
                    f"{path} was not written with {self.ids_per_range} ids per range"
                )
            paths_by_range[int(range_id)] = path
        return paths_by_range

    def _folders(
        self, through: int | None
    ) -> tuple[dict[int, list[str]], list[str], set[int] | None]:
        """Return the live folders by range ID, the superseded folders, and the range IDs rewritten since the origin.

        The last element is None if the origin table is not live.
        """
        live = defaultdict(list)
        superseded = []
        revised = set()
        for part in reversed(self.live_parts(through)):
            if not part.batch:
                return live, superseded, revised
            if part.path not in self._known_ranges:
                self._known_ranges[part.path] = self._ranges_in(part.path)
            paths_by_range = self._known_ranges[part.path]
            for range_id, folder in paths_by_range.items():
                (superseded if range_id in revised else live[range_id]).append(folder)
            if part.mode == REVISE:
                revised |= paths_by_range.keys()
        return live, superseded, None

    def _read_ranges(
        self, range_ids: Collection[int] | None, through: int | None
    ) -> DataFrame:
        live, _, revised = self._folders(through)
        paths = [
            path
            for range_id in sorted(live if range_ids is None else range_ids)
            for path in live.get(range_id, ())
        ]
        if revised is None or (revised and revised >= self._origin_summary[0]):
            return self._load(paths)
        origin_filter = (
            ~self._within(revised)
            if range_ids is None
            else self._within({*range_ids} - revised)
        )
        origin_df = self._origin_rows.filter(origin_filter)
        return origin_df.union(self._load(paths)) if paths else origin_df

    def _within(self, range_ids: set[int]) -> Column:
        """Return a predicate for the given ranges, using ID intervals when there are few, to allow pushdown."""
        starts = sorted(
            range_id for range_id in range_ids if range_id - 1 not in range_ids
        )
        ends = sorted(
            range_id for range_id in range_ids if range_id + 1 not in range_ids
        )
        if len(starts) > _MAX_PUSHED_INTERVALS:
            return self._range.isin(range_ids)
        key = col(self.range_by)
        width = self.ids_per_range
        intervals = [
            key.between(start * width, (end + 1) * width - 1)
            for start, end in zip(starts, ends)
        ]
        in_intervals = reduce(or_, intervals, lit(False))
        return (
            key.isNull() | in_intervals
            if 0 in range_ids
            else key.isNotNull() & in_intervals
        )

    def _revise(
        self,
        range_ids: set[int],
        transform: Callable[[DataFrame], DataFrame],
        batch: int,
    ) -> None:
        def write_revision(folder: str) -> None:
            self._save(transform(self._read_ranges(range_ids, None)), folder)
            written_ranges = self._ranges_in(folder).keys()
            if written_ranges - range_ids:
                raise ValueError(
                    f"a revision of {self.path} has rows outside its ranges"
                )
            for empty_range in range_ids - written_ranges:
                files.touch(
                    self.spark, f"{folder}/{self._partition}={empty_range}/_EMPTY"
                )

        if range_ids:
            self._publish(batch, REVISE, write_revision)

    def _save(self, df: DataFrame, folder: str, numbered: bool = False) -> None:
        """Write `df` partitioned by ID range. Adaptive execution splits large partitions and coalesces small ones."""
        df = cast_to_schema(
            df.withColumn(self.serial, lit(None)) if numbered else df, self.schema
        )
        df = df.withColumn(self._partition, self._range).hint(
            "rebalance", self._partition
        )
        if self.serial:
            previous_max = self._highest(None)
            df = (
                df.withColumn(self.serial, generate_unique_key(after=previous_max or 0))
                if numbered
                else df
            )
            df, observation = observe_metrics(df, F.max(self.serial))
        sorted_df = df.sortWithinPartitions(
            self._partition, *(self.sort_by or [self.range_by])
        )
        options = COMPACT_PARQUET_OPTIONS if self.format == "parquet" else {}
        sorted_df.write.save(
            folder, self.format, partitionBy=self._partition, **options
        )
        if self.serial and (
            max_keys := {previous_max, *observation.get.values()} - {None}
        ):
            files.touch(self.spark, f"{folder}/{_HIGHEST}.{max(max_keys)}")
