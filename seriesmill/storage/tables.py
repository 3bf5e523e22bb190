"""Parquet-backed tables with incremental commits that are safe to interrupt at any point.

Each write goes to a new numbered subdirectory and becomes visible once Spark writes its ``_SUCCESS`` marker.
Incomplete writes are ignored and only one write is read per commit number, so batch replays are idempotent for
a stream that uses the batch ID as the commit number. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

_COMMIT = "_commit"
_CHANGES, _SNAPSHOT = "changes", "snapshot"
_MARKER = re.compile(rf"/((\d+)-({_CHANGES}|{_SNAPSHOT})-\w+)/_SUCCESS")
_COMMITS_BEFORE_COMPACTING = 16
_MOST_COMMITS_TO_READ = 512


class _Commit(NamedTuple):
    number: int
    kind: str
    path: str


class AppendTable:
    """An append-only table that retains every committed row."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def is_new(self) -> bool:
        """Return True if the table has no commits."""
        return not self._commits()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding commit number ``before``."""
        commits = self._commits(before)
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._combine(commits).select(*self.schema.names)

    def next_number(self) -> int:
        """Return the default number for the next commit."""
        return max((commit.number + 1 for commit in self._commits()), default=0)

    def written_since(self, number: int) -> DataFrame:
        """Read rows from commit ``number`` onward, including older rows if the table has since been compacted."""
        commits = [commit for commit in self._commits() if commit.number >= number]
        return self._scan(commits).drop(_COMMIT) if commits else self.read(before=0)

    def commit(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``rows`` as commit ``number`` (the next number by default) and return the written rows."""
        prior_commits = self._commits(number)
        if self._worth_compacting(prior_commits):
            self._write(
                self._combine(prior_commits), prior_commits[-1].number, _SNAPSHOT
            )
        if number is None:
            number = prior_commits[-1].number + 1 if prior_commits else 0
        return self._scan([self._write(rows, number, _CHANGES)]).drop(_COMMIT)

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(commits)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_COMMIT, "long")
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _write(self, rows: DataFrame, number: int, kind: str) -> _Commit:
        path = f"{self.folder}/{number:010d}-{kind}-{uuid.uuid4().hex}"
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = typed_df.withColumn(_COMMIT, lit(number).cast("long")).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return _Commit(number, kind, path)

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List the latest snapshot and one completed write per subsequent commit number, oldest first."""
        file_system, pattern = self._locate(f"{self.folder}/*-*-*/_SUCCESS")
        # Fetch the listing from the JVM as one string; per-entry calls would take minutes for a long-running stream.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.globStatus(pattern))
        markers = apache.commons.lang3.ArrayUtils.toString(paths)
        completed = [
            _Commit(int(number), kind, f"{self.folder}/{name}")
            for name, number, kind in _MARKER.findall(markers)
            if before is None or int(number) < before
        ]
        start = max(
            (commit.number for commit in completed if commit.kind == _SNAPSHOT),
            default=0,
        )
        return list(
            {
                commit.number: commit
                for commit in sorted(completed)
                if commit.number >= start
            }.values()
        )

    def _worth_compacting(self, commits: Sequence[_Commit]) -> bool:
        """Return True if compaction is due.

        Compact once the later commits together reach the size of the first, which amortises the rewrite cost,
        or once there are too many to read.
        """
        if (
            len(commits) <= _COMMITS_BEFORE_COMPACTING
            or (len(commits) - 1) % _COMMITS_BEFORE_COMPACTING
        ):
            return False
        locations = (self._locate(commit.path) for commit in commits)
        base_size, *delta_sizes = (
            file_system.getContentSummary(path).getLength()
            for file_system, path in locations
        )
        return (
            sum(delta_sizes) >= base_size or len(delta_sizes) >= _MOST_COMMITS_TO_READ
        )

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class KeyedTable(AppendTable):
    """A table whose commits are upserts: the rows committed for a key replace all its earlier rows."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        base_df = self._scan(commits[:1])
        if len(commits) == 1:
            return base_df
        changes_df = self._scan(commits[1:])
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(commits) > 2:
            commit_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc(_COMMIT))
            )
            changes_df = (
                changes_df.withColumn("_age", commit_rank)
                .where(col("_age") == 1)
                .drop("_age")
            )
        return unchanged_df.unionByName(changes_df)
