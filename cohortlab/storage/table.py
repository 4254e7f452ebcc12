"""Versioned output tables with atomic commits.

Spark writes each change to a new subdirectory, and a small JSON commit file then lists the parts that
make up the table. If a job fails mid-write, the previous commit remains current. Nothing is
overwritten or deleted, so readers always see a consistent snapshot. Concurrent writers are not supported.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import accumulate, groupby, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    reduce,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cohortlab.functions.literals import typed_literal
from cohortlab.operators.bloom import BloomFilter
from cohortlab.operators.joins import MAX_BROADCAST_ROWS, null_safe_join, source_bytes
from cohortlab.storage.files import Folder
from cohortlab.storage.scratch import materialize

CommitMetadata = Mapping[str, str | int | bool]

CHEAP_SHUFFLE_BYTES = 1 << 20
MAX_RANGE_FILES = 4
SET_ASIDE = -1
PLAIN_CSV_SETTING = "spark.cohortlab.export.plainRows"
PLAIN_CSV_ROWS = 1 << 20


@dataclass(frozen=True)
class Commit:
    """A table version. ``parts`` lists its data paths; in a keyed table, ``starts`` has their ranges' lower bounds."""

    version: int = 0
    parts: list[str] = field(default_factory=list)
    starts: list = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @cached_property
    def ranges(self) -> list[tuple[object, list[str]]]:
        """The lower bound and files of each key range, in key order."""
        by_start = groupby(zip(self.starts, self.parts), key=lambda file: file[0])
        return [(start, [part for _, part in files]) for start, files in by_start]


@dataclass(frozen=True)
class AffectedRanges:
    """The key ranges ``touched`` by a change. ``grazed`` is the sparsely updated subset, with few changed keys.

    Unchanged rows in sparsely updated ranges have been copied without a shuffle, and ``staying`` lists the range ID
    and path of each resulting file. ``moving`` holds the remaining rows of the affected ranges, which get shuffled.
    """

    touched: Collection[int] = ()
    moving: DataFrame | None = None
    grazed: Collection[int] = ()
    staying: Sequence[tuple[int, str]] = ()


class StoredTable:
    """A Parquet table that is fully replaced on each write.

    ``notes`` is metadata committed atomically with the data. Jobs record their progress in it, so that after a
    restart they can tell which work has been committed.
    """

    file_format = "parquet"
    options: Mapping[str, str | bool] = {"compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    @property
    def exists(self) -> bool:
        return self._folder.has(_commit_path(1))

    @property
    def notes(self) -> CommitMetadata:
        return self._latest().notes

    @property
    def folders(self) -> list[str]:
        """The data directories referenced by the latest commit, oldest first. All others are superseded."""
        return sorted(
            {
                f"{self._folder.path}/{part.split('/')[0]}"
                for part in self._latest().parts
            }
        )

    def read(self) -> DataFrame:
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"no finished table in {self._folder.path}")
        return self._scan(commit, commit.parts)

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None, **writer_options
    ) -> Self:
        """Replace the table's contents with ``rows``."""
        previous = self._latest()
        return self._commit(
            previous,
            rows,
            notes,
            [(self._write(previous, rows, **writer_options), None)],
        )

    def _latest(self) -> Commit:
        """Find the latest commit by exponential search over consecutive versions, avoiding a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            Commit(**json.loads(self._folder.read_text(_commit_path(version))))
            if version
            else Commit()
        )

    def _scan(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(**self.options)
        return reader.schema(StructType.fromJson(commit.schema)).load(
            [f"{self._folder.path}/{part}" for part in parts]
        )

    def _write(self, previous: Commit, rows: DataFrame, **writer_options) -> str:
        name = f"table_version={previous.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.save(
            f"{self._folder.path}/{name}",
            self.file_format,
            **self.options,
            **writer_options,
        )
        return name

    def _commit(
        self,
        previous: Commit,
        rows: DataFrame,
        notes: CommitMetadata | None,
        manifest: Sequence[tuple],
    ) -> Self:
        parts = [part for part, _ in manifest]
        starts = [start for _, start in manifest]
        notes = {**previous.notes, **(notes or {})}
        commit = Commit(
            previous.version + 1, parts, starts, rows.schema.jsonValue(), notes
        )
        self._folder.publish_text(
            _commit_path(commit.version), json.dumps(asdict(commit), default=str)
        )
        return self


class KeyedTable(StoredTable):
    """A copy-on-write table whose files are range-partitioned by the first of its ``keys``, nulls first.

    A change reads and rewrites only the files in the affected ranges, and reading the table is a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        if not keys:
            raise ValueError("a keyed table needs keys")
        super().__init__(spark, path)
        self.keys = list(keys)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Self:
        previous = self._latest()
        return self._rewrite(
            Commit(previous.version, notes=previous.notes),
            AffectedRanges(),
            self._ranged(rows),
            notes,
        )

    def lookup(self, lookup_keys: DataFrame) -> DataFrame | None:
        """Return the rows matching ``lookup_keys``, or None if the table has no commits."""
        commit = self._latest()
        if not commit.version:
            return None
        counts = self._hits(commit, lookup_keys)
        stored = self._scan_ranges(commit, counts)
        if len(commit.ranges) > 1 and source_bytes(stored) > CHEAP_SHUFFLE_BYTES:
            stored = BloomFilter(
                lookup_keys, self.keys[0], sum(counts.values())
            ).possible_hits(stored)
        return self._matching(stored, lookup_keys)

    def read_onward(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the first range that ``lookup_keys`` falls in, by its first key column, and all later ranges."""
        commit = self._latest()
        end = len(commit.ranges)
        return self._scan_ranges(
            commit, range(min(self._hits(commit, lookup_keys), default=end), end)
        )

    def merge(
        self,
        load: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> Self:
        """Merge ``load`` into the table in one shuffle, applying ``merge_fn`` to the union of new and stored rows.

        ``merge_fn`` must process each key independently and return the rows of keys absent from ``load`` unchanged.
        """
        previous = self._latest()
        affected = self._reach(previous, load)
        rows = (
            load
            if affected.moving is None
            else self._checked(load, affected.moving).union(affected.moving)
        )
        return self._rewrite(previous, affected, merge_fn(self._ranged(rows)), notes)

    def revise(
        self,
        changed_keys: DataFrame,
        update_fn: Callable[[DataFrame | None], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> Self:
        """Replace the rows matching ``changed_keys`` with the output of ``update_fn`` on their ``lookup`` result.

        ``changed_keys`` is evaluated several times, and ``update_fn`` must return rows for these keys only.
        """
        previous = self._latest()
        affected = self._reach(previous, changed_keys)
        if affected.moving is None:
            return self._rewrite(
                previous, affected, self._ranged(update_fn(None)), notes
            )
        rows = self._checked(
            update_fn(self._matching(affected.moving, changed_keys)), affected.moving
        )
        # The range shuffle co-locates the changed keys with the rows they replace, avoiding a separate join shuffle.
        dfs_by_role = {
            "new": rows,
            "old": affected.moving,
            "key": changed_keys.select(*self.keys).distinct(),
        }
        new, old, keys = (
            df.withColumn("_role", lit(role)) for role, df in dfs_by_role.items()
        )
        combined = self._ranged(
            new.union(old).unionByName(keys, allowMissingColumns=True)
        )
        is_changed = bool_or(col("_role") == "key").over(Window.partitionBy(*self.keys))
        merged = combined.withColumn("_is_named", is_changed).filter(
            "_role = 'new' OR NOT _is_named"
        )
        return self._rewrite(
            previous, affected, merged.drop("_role", "_is_named"), notes
        )

    def upsert(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        removing: DataFrame | None = None,
    ) -> Self:
        """Upsert ``rows``, replacing all stored rows with matching keys, and delete the keys in ``removing``."""
        rows = materialize(rows)
        changed_keys = (
            rows
            if removing is None
            else rows.select(*self.keys).union(removing.select(*self.keys))
        )
        return self.revise(changed_keys, lambda _: rows, notes)

    def _checked(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        if stored.schema.simpleString() != rows.schema.simpleString():
            raise ValueError(f"the rows don't have the columns of {self._folder.path}")
        return rows

    def _ranged(self, rows: DataFrame) -> DataFrame:
        """Range-partition by the first key, which splits ranges that have grown too large for one task."""
        return rows.repartitionByRange(self.keys[0])

    def _range_number(self, commit: Commit, rows: DataFrame) -> Column:
        """Build an expression that finds each row's range ID by binary search."""
        key = col(self.keys[0])
        key_type = rows.schema[self.keys[0]].dataType.simpleString()
        starts = typed_literal(
            [start for start, _ in commit.ranges], f"array<{key_type}>"
        )
        steps = typed_literal(
            [1 << bit for bit in reversed(range(len(commit.ranges).bit_length()))],
            "array<int>",
        )
        return reduce(
            steps,
            lit(0),
            lambda idx, step: when(
                get(starts, idx + step) <= key, idx + step
            ).otherwise(idx),
        )

    def _hits(self, commit: Commit, lookup_keys: DataFrame) -> dict[int, int | None]:
        """Count the rows of ``lookup_keys`` per range ID. A single-range table skips the count and maps to None."""
        if len(commit.ranges) <= 1:
            return dict.fromkeys(range(len(commit.ranges)))
        return dict(
            lookup_keys.select(self._range_number(commit, lookup_keys).alias("range"))
            .groupBy("range")
            .count()
            .collect()
        )

    def _scan_ranges(self, commit: Commit, range_ids: Iterable[int]) -> DataFrame:
        return self._scan(
            commit,
            [part for idx in sorted(range_ids) for part in commit.ranges[idx][1]],
        )

    def _matching(self, stored: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        return null_safe_join(
            stored, lookup_keys.select(*self.keys).distinct(), "left_semi"
        )

    def _reach(self, commit: Commit, changed_keys: DataFrame) -> AffectedRanges:
        """Find the affected ranges and split the sparsely updated ones into changed and unchanged rows.

        The ranges with the fewest changed keys count as sparse, up to the broadcast row limit. A range with
        too many files is compacted instead.
        """
        if not commit.version:
            return AffectedRanges()
        counts = self._hits(commit, changed_keys)
        candidates = sorted(
            (
                idx
                for idx in counts
                if counts[idx] and len(commit.ranges[idx][1]) < MAX_RANGE_FILES
            ),
            key=counts.get,
        )
        sparse_ids = {
            idx
            for idx, total in zip(candidates, accumulate(map(counts.get, candidates)))
            if total <= MAX_BROADCAST_ROWS
        }
        if (
            not sparse_ids
            or source_bytes(stored := self._scan_ranges(commit, sparse_ids))
            <= CHEAP_SHUFFLE_BYTES
        ):
            return AffectedRanges(counts, self._scan_ranges(commit, counts))
        files = self._set_aside(
            commit,
            stored,
            changed_keys.filter(
                self._range_number(commit, changed_keys).isin(sparse_ids)
            ),
        )
        staged = self._scan(commit, [part for idx, part in files if idx == SET_ASIDE])
        to_shuffle = self._scan_ranges(commit, counts.keys() - sparse_ids).union(staged)
        return AffectedRanges(
            counts,
            to_shuffle,
            sparse_ids,
            [(idx, part) for idx, part in files if idx != SET_ASIDE],
        )

    def _set_aside(
        self, commit: Commit, stored: DataFrame, changed_keys: DataFrame
    ) -> list[tuple[int, str]]:
        """Copy ``stored`` in one pass and return the range ID and path of each new file.

        Rows matching the small set of ``changed_keys`` are staged in the ``SET_ASIDE`` range, which is never
        committed. An update reads them several times, and staging avoids rescanning the unchanged rows.
        """
        keys = (
            changed_keys.select(*self.keys)
            .distinct()
            .withColumn("key_range", lit(SET_ASIDE))
        )
        tagged = null_safe_join(stored, broadcast(keys), "left")
        written = self._write_ranges(
            commit, tagged, coalesce("key_range", self._range_number(commit, stored))
        )
        paths = (uri.split("/")[-3:] for uri in written.inputFiles())
        return [
            (int(path[1].removeprefix("key_range=")), "/".join(path)) for path in paths
        ]

    def _write_ranges(
        self, previous: Commit, rows: DataFrame, key_range: Column
    ) -> DataFrame:
        """Write sorted files partitioned by ``key_range`` and read them back."""
        sorted_rows = rows.withColumn("key_range", key_range).sortWithinPartitions(
            "key_range", self.keys[0]
        )
        folder = self._write(
            previous, sorted_rows, partitionBy="key_range", maxRecordsPerFile=0
        )
        return self.spark.read.schema(sorted_rows.schema).parquet(
            f"{self._folder.path}/{folder}"
        )

    def _rewrite(
        self,
        previous: Commit,
        affected: AffectedRanges,
        partitioned: DataFrame,
        notes: CommitMetadata | None,
    ) -> Self:
        """Replace the affected ranges with the ``partitioned`` rows and the copied unchanged rows, then commit."""
        key = self.keys[0]
        written = self._write_ranges(
            previous, partitioned, self._range_number(previous, partitioned)
        )
        relative_path = substring_index("_metadata.file_path", "/", -3)
        file_stats = (
            written.groupBy("key_range", relative_path)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        bounds = sorted(
            (low, high)
            for idx, _, low, high in file_stats
            if idx not in affected.grazed and low is not None
        )
        if any(high >= low for (_, high), (low, _) in pairwise(bounds)):
            raise ValueError(
                f"the rows for {self._folder.path} were not combined key by key"
            )
        files = [
            (idx, part, previous.ranges[idx][0] if idx in affected.grazed else low)
            for idx, part, low, _ in file_stats
        ]
        files += [
            (idx, part, previous.ranges[idx][0]) for idx, part in affected.staying
        ]
        for idx, (start, parts) in enumerate(previous.ranges):
            files += [
                (idx, part, start) for part in parts if idx not in affected.touched
            ]
        files.sort(key=lambda file: (file[0], file[2] is not None, file[2]))
        return self._commit(previous, partitioned, notes, [file[1:] for file in files])


class CsvExport(StoredTable):
    """A table stored as CSV with a header, nulls as ``NA``, and quotes, commas and spaces preserved."""

    file_format = "csv"
    options = {
        "header": True,
        "nullValue": "NA",
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        least_rows: int = 0,
        **writer_options,
    ) -> Self:
        """Replace the export, as ``.csv.gz`` if the minimum row count ``least_rows`` exceeds the spreadsheet limit."""
        if least_rows > int(
            self.spark.conf.get(PLAIN_CSV_SETTING, str(PLAIN_CSV_ROWS))
        ):
            writer_options.setdefault("compression", "gzip")
        return super().replace(rows, notes, **writer_options)


def _commit_path(version: int) -> str:
    return f"_commits/{version:06d}.json"
