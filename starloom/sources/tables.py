"""Batch-versioned tables that are never overwritten in place.

Each write goes to a new directory, `batch=<number>.<mode>.<attempt>`, and becomes visible only once its commit
marker is created. As a result, readers never see partial writes, a failed write leaves the table unchanged,
a job can read the table it is replacing, and rewriting a committed batch is a no-op.
Nothing is renamed or deleted, which makes this safe on object stores. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources import files

COMMIT_MARKER = "_PUBLISHED"
# Write modes: full overwrite, partial overwrite and append. A batch may revise first and then append.
REPLACE = "replace"
REVISE = "revise"
APPEND = "append"

_BATCH_FOLDER_PATTERN = re.compile(
    rf".*/batch=(?P<batch>\d+)\.(?P<mode>{REPLACE}|{REVISE}|{APPEND})\.\w+"
)

Check = Callable[[DataFrame], None]


class Commit(NamedTuple):
    """A single committed write."""

    batch: int
    mode: str
    path: str


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


@dataclass(frozen=True)
class Table:
    """A versioned table made up of the latest full overwrite and all subsequent appends.

    `origin` is the path of an existing table to use as batch 0. It is read in place, using `origin_format` and
    its own schema, then cast to this table's schema. It is never modified.
    """

    spark: SparkSession
    path: str
    schema: StructType
    origin: str | None = None
    format: str = "parquet"
    origin_format: str | None = None

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of batch `through`. The result is empty if there are no commits."""
        return self._read_parts(self.live_parts(through))

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows from one batch's append or full overwrite, even if they have since been superseded."""
        return self._read_parts(
            [
                commit
                for commit in self._newest_first(batch, batch)
                if commit.mode != REVISE
            ]
        )

    def read_history(self) -> DataFrame:
        """Return the union of `read_batch` over all batches, e.g. every row ever staged."""
        return self._read_parts(
            [commit for commit in self.parts() if commit.mode != REVISE]
        )

    def read_appended(self) -> DataFrame:
        """Read the rows appended since the origin or the last full overwrite, with a `batch` column."""
        paths = [commit.path for commit in self.live_parts() if commit.mode == APPEND]
        df = self._load(
            paths, StructType([StructField("batch", StringType()), *self.schema])
        )
        return df.withColumn("batch", substring_index("batch", ".", 1).cast("int"))

    def has_reached(self, batch: int, mode: str = APPEND) -> bool:
        """Return whether the write for this batch and mode, or a later write, has been committed."""
        latest_commit = next(self._newest_first(), None)
        return latest_commit is not None and _commit_sort_key(
            batch, mode
        ) <= _commit_sort_key(latest_commit.batch, latest_commit.mode)

    def exists(self, through: int | None = None) -> bool:
        return any(self._newest_first(through))

    def next_batch(self) -> int:
        return next((commit.batch for commit in self._newest_first()), 0) + 1

    def append(self, df: DataFrame, batch: int) -> None:
        """Append `df` to the table."""
        self._publish(batch, APPEND, lambda path: self._save(df, path))

    def replace(self, df: DataFrame, batch: int, validate: Check | None = None) -> None:
        """Overwrite the table with `df`. `validate` receives the written rows and can raise to abort the commit."""
        self._publish(batch, REPLACE, lambda path: self._save(df, path), validate)

    def parts(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._newest_first())[::-1]

    def live_parts(self, through: int | None = None) -> list[Commit]:
        """Return the commits that make up the snapshot, oldest first."""
        commits = []
        for commit in self._newest_first(through):
            commits.append(commit)
            if commit.mode == REPLACE:
                break
        return commits[::-1]

    def superseded(self, through: int) -> list[str]:
        """List the directories not needed by snapshots at batch `through` or later, excluding the origin."""
        base_batch = min(
            (commit.batch for commit in self.live_parts(through)), default=0
        )
        return [commit.path for commit in self.parts() if 0 < commit.batch < base_batch]

    def _newest_first(
        self, through: int | None = None, since: int = 0
    ) -> Iterator[Commit]:
        """Yield commits newest first, checking commit markers lazily."""
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch,
            files.glob_paths(self.spark, f"{self.path}/batch=*"),
        )
        candidates = [
            Commit(int(match["batch"]), match["mode"], match.string)
            for match in matches
            if match
        ]
        last_sort_key = None
        for commit in sorted(
            candidates,
            key=lambda commit: _commit_sort_key(commit.batch, commit.mode),
            reverse=True,
        ):
            in_range = since <= commit.batch and (
                through is None or commit.batch <= through
            )
            if (
                in_range
                and _commit_sort_key(commit.batch, commit.mode) != last_sort_key
                and self._is_published(commit)
            ):
                last_sort_key = _commit_sort_key(commit.batch, commit.mode)
                yield commit
        if self.origin and since == 0:
            yield Commit(0, REPLACE, self.origin)

    @cached_property
    def _known_parts(self) -> set[Commit]:
        """Cache of confirmed commits. Commits are immutable, so each is checked only once per table instance."""
        return set()

    def _is_published(self, commit: Commit) -> bool:
        if commit not in self._known_parts and files.exists(
            self.spark, f"{commit.path}/{COMMIT_MARKER}"
        ):
            self._known_parts.add(commit)
        return commit in self._known_parts

    def _publish(
        self,
        batch: int,
        mode: str,
        write: Callable[[str], None],
        validate: Check | None = None,
    ) -> None:
        if batch < 1:
            raise ValueError(f"batches are numbered from 1, not {batch}")
        if self.has_reached(batch, mode):
            return
        batch_path = f"{self.path}/batch={batch:08d}.{mode}.{uuid.uuid4().hex}"
        write(batch_path)
        if validate:
            validate(self._load([batch_path]))
        files.touch(self.spark, f"{batch_path}/{COMMIT_MARKER}")

    def _save(self, df: DataFrame, path: str) -> None:
        cast_to_schema(df, self.schema).write.save(path, self.format)

    @cached_property
    def _origin_rows(self) -> DataFrame:
        return cast_to_schema(
            self.spark.read.load(self.origin, self.origin_format or self.format),
            self.schema,
        )

    def _read_parts(self, commits: list[Commit]) -> DataFrame:
        batch_paths = [commit.path for commit in commits if commit.batch]
        if len(batch_paths) == len(commits):
            return self._load(batch_paths)
        return (
            self._origin_rows.union(self._load(batch_paths))
            if batch_paths
            else self._origin_rows
        )

    def _load(
        self, paths: list[str], read_schema: StructType | None = None
    ) -> DataFrame:
        """Load the given directories. `read_schema` may include partition columns derived from their names."""
        read_schema = read_schema or self.schema
        if not paths:
            return empty_dataframe(self.spark, read_schema)
        # Omit basePath if the table has its own `batch` column, so partition discovery does not shadow it.
        options = {} if "batch" in self.schema.names else {"basePath": self.path}
        return self.spark.read.load(paths, self.format, read_schema, **options).select(
            read_schema.names
        )


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(Table):
    """A partitioned table that supports dynamic partition overwrite.

    Overwrites are keyed on the last partition column: a batch containing any row for, say, a given day
    supersedes that day across all outer partitions. Writes do not shuffle, so callers should repartition
    by the partition columns first.
    """

    partition_by: tuple[str, ...]

    def replace_partitions(
        self, df: DataFrame, batch: int, validate: Check | None = None
    ) -> None:
        """Overwrite only the partitions present in `df`."""
        self._publish(batch, APPEND, lambda path: self._save(df, path), validate)

    def append(self, df: DataFrame, batch: int) -> None:
        raise TypeError(
            "a partitioned table is written in whole partitions; use replace_partitions"
        )

    def read(self, through: int | None = None) -> DataFrame:
        commits = self.live_parts(through)
        if len(commits) == 1:
            return self._load([commits[0].path])
        partition_glob = "/".join(f"{column}=*" for column in self.partition_by)
        latest_batch_by_partition: dict[str, int] = {}
        partition_paths = []
        for commit in reversed(commits):
            for path in files.glob_paths(self.spark, f"{commit.path}/{partition_glob}"):
                if (
                    latest_batch_by_partition.setdefault(
                        path.rpartition("/")[2], commit.batch
                    )
                    == commit.batch
                ):
                    partition_paths.append(path)
        return self._load(partition_paths)

    def _save(self, df: DataFrame, path: str) -> None:
        cast_to_schema(df, self.schema).write.save(
            path, self.format, partitionBy=list(self.partition_by)
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Commit `df` as the next snapshot of the table at `path` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df, table.next_batch())
    return table.read()


def _commit_sort_key(batch: int, mode: str) -> tuple[int, bool]:
    return batch, mode != REVISE
