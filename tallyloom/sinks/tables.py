"""Parquet tables with atomic, idempotent batch writes.

Plain Parquet has no transactions, and a stream replays its last batch on restart. Each write therefore
goes to a new folder and becomes visible only once an empty marker of the same name exists in `_commits`.
Files are never overwritten, so readers never see a partial batch. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    raise_error,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyloom.functions.money import sum_columns
from tallyloom.functions.times import (
    SECONDS_PER_HOUR,
    day_number,
    to_interval,
    epoch_micros,
    to_micros,
    slot_start,
)
from tallyloom.operators.latest import get_latest_per_key
from tallyloom.storage import (
    SharedPath,
    materialize,
    create_empty_df,
    create_scratch_dir,
    scratch_scope,
    get_table_codec,
)

# To avoid small files, every 16 batches are compacted into one folder, then every 16 of those, and so
# on. Compacted or replaced folders are retained for the same number of batches so readers can finish.
MERGE_EVERY = 16

_MANIFEST = "_manifest.json"

# Day partitions are sorted by this epoch-microsecond column. Unlike timestamp_ntz, an integer supports Parquet
# page skipping, and small pages make that more effective. The number of range predicates per lookup is capped.
_INSTANT_COLUMN = "_instant"
_ROWS_PER_PAGE = 500
_MAX_RANGES = 64

# Rows are rebalanced by day to avoid small files. Files averaging at least this many rows are large enough.
_ROWS_PER_FILE = 10_000

# Tables used for key lookups are sorted by this hash instead. A lookup collects one range per hash prefix.
_HASH_COLUMN = "_hash"
_LEADING_BITS = 12

Compactor = Callable[[DataFrame, int], DataFrame]


class _Commit(NamedTuple):
    """A committed folder covering batch IDs `first` through `last`."""

    first: int
    last: int
    folder: str


class BatchTable:
    """A table that each batch appends to or overwrites.

    With `day_of`, rows are partitioned by the `day_number` of that column, so reads of specific days
    prune the other partitions. Alternatively, with `hash_of`, files are sorted by a hash of those
    columns, so lookups by their values can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        day_of: str | None = None,
        hash_of: Sequence[str] = (),
    ):
        if day_of and hash_of:
            raise ValueError("a table is filed by day or by hash, not both")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._day_of = day_of
        self._hash_of = hash_of
        self._written_here: list[_Commit] = []

    def next_batch_id(self) -> int:
        return max((commit.last + 1 for commit in self._commits()), default=0)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Streams replay only the last batch, so older IDs raise."""
        last_batch_id = self.next_batch_id() - 1
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} has batch {last_batch_id} but is given batch {batch_id}; was the checkpoint lost?"
            )
        return batch_id == last_batch_id

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        note: dict | None = None,
        condense: Compactor | None = None,
        *,
        stored: bool = False,
    ) -> None:
        """Append a batch unless it is already committed. `note` is metadata committed atomically with it.

        `condense` may drop or combine rows during compaction; it also receives the first compacted batch ID.
        `stored` indicates that `df` is cheap to scan twice. It is then rebalanced by day only if the write
        would otherwise produce small files.
        """
        if not self.has(batch_id):
            self._merge_before(batch_id, condense)
            self._commit(batch_id, batch_id, df, note, stored)

    def replace(self, batch_id: int, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with `df` as of this batch, unless the batch is already committed."""
        if not self.has(batch_id):
            self._commit(0, batch_id, df, note)

    def read(
        self, *, before: int | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot `before` a batch, optionally restricted to `days`."""
        return self._load(
            self.folders(before) if days is None else self._day_folders(before, days)
        )

    def read_near(
        self, df: DataFrame, margin_seconds: float = 0, *, before: int | None = None
    ) -> DataFrame:
        """Read a superset of the rows whose timestamp is within `margin_seconds` of any timestamp in `df`."""
        ranges = _collect_time_ranges(df, self._day_of, to_micros(margin_seconds))
        micros_per_day = to_micros(24 * SECONDS_PER_HOUR)
        days = {
            day
            for start, end in ranges
            for day in range(start // micros_per_day, end // micros_per_day + 1)
        }
        return self._load_ranges(
            self._day_folders(before, days), _INSTANT_COLUMN, ranges
        )

    def read_alike(self, df: DataFrame, *, before: int | None = None) -> DataFrame:
        """Read a superset of the rows that match any row of `df` on the hashed columns."""
        key_hash = self._hash()
        ranges_df = df.groupBy(shiftright(key_hash, 64 - _LEADING_BITS)).agg(
            F.min(key_hash), F.max(key_hash)
        )
        return self._load_ranges(
            self.folders(before),
            _HASH_COLUMN,
            sorted((low, high) for _, low, high in ranges_df.collect()),
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a recent batch."""
        return self._load(
            [
                f"{self.path}/{c.folder}"
                for c in self._commits()
                if c.first == c.last == batch_id
            ]
        )

    def folders(self, before: int | None = None) -> list[str]:
        """Return the table's active data folders, newest first."""
        return [f"{self.path}/{commit.folder}" for commit in self._current(before)]

    def last_note(self, before: int | None = None) -> dict:
        """Return the commit metadata of the latest batch, or of the latest one `before` a batch."""
        folders = self.folders(before)
        return _manifest(self.spark, folders[0])["note"] if folders else {}

    def _commit(
        self,
        first_batch_id: int,
        last_batch_id: int,
        df: DataFrame,
        note: dict | None,
        stored: bool = False,
    ) -> None:
        commit = _Commit(
            first_batch_id,
            last_batch_id,
            f"{first_batch_id:010d}-{last_batch_id:010d}-{uuid.uuid4().hex}",
        )
        df = df.select(*map(_conform_column, self.schema))
        if self._day_of:
            timestamp = col(self._day_of).cast("timestamp_ntz")
            with_day_df = df.withColumn("day", day_number(timestamp))
            if not (stored and _has_enough_rows_per_day_file(with_day_df)):
                with_day_df = with_day_df.hint("rebalance", "day")
            writer = (
                with_day_df.withColumn(_INSTANT_COLUMN, epoch_micros(timestamp))
                .sortWithinPartitions("day", _INSTANT_COLUMN)
                .write
            )
            writer = writer.partitionBy("day").option(
                "parquet.page.row.count.limit", _ROWS_PER_PAGE
            )
        elif self._hash_of:
            writer = (
                df.withColumn(_HASH_COLUMN, self._hash())
                .sortWithinPartitions(_HASH_COLUMN)
                .write
            )
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        else:
            writer = df.write
        writer.parquet(
            f"{self.path}/{commit.folder}", compression=get_table_codec(df.sparkSession)
        )
        manifest = {"schema": self.schema.jsonValue(), "note": note or {}}
        self._at(f"{commit.folder}/{_MANIFEST}").write_text(json.dumps(manifest))
        self._at(f"_commits/{commit.folder}").write_text("")
        self._written_here.append(commit)
        self._remove_superseded(before=last_batch_id - MERGE_EVERY)

    def _merge_before(self, batch_id: int, condense: Compactor | None) -> None:
        """Compact the largest block of earlier batches whose boundary this batch is the first to cross."""
        prev_batch_id, block_size = max(self.next_batch_id() - 1, 0), 1
        while prev_batch_id // (block_size * MERGE_EVERY) != batch_id // (
            block_size * MERGE_EVERY
        ):
            block_size *= MERGE_EVERY
        commits = [
            commit
            for commit in self._current()
            if commit.first // block_size == prev_batch_id // block_size
        ]
        if len(commits) > 1:
            df = self._load([f"{self.path}/{commit.folder}" for commit in commits])
            first_batch_id = commits[-1].first
            self._commit(
                first_batch_id,
                commits[0].last,
                condense(df, first_batch_id) if condense else df,
                self.last_note(),
            )

    def _remove_superseded(self, before: int) -> None:
        """Delete commits written by this instance that were already superseded `before` a batch."""
        old_commits = [commit for commit in self._written_here if commit.last < before]
        active_commits = self._current(before) if old_commits else []
        for commit in old_commits:
            if commit not in active_commits:
                self._at(f"_commits/{commit.folder}").delete()
                self._at(commit.folder).delete()
                self._written_here.remove(commit)

    def _commits(self) -> list[_Commit]:
        markers = self._at("_commits").children()
        return [
            _Commit(*map(int, name.split("-")[:2]), name)
            for name in markers
            if name[0].isdigit()
        ]

    def _current(self, before: int | None = None) -> list[_Commit]:
        """Return the commits not superseded by a compaction or overwrite, newest first."""
        active_commits: list[_Commit] = []
        for commit in sorted(
            self._commits(), key=lambda c: (-c.last, c.first, c.folder)
        ):
            upper_bound = active_commits[-1].first if active_commits else before
            if upper_bound is None or commit.last < upper_bound:
                active_commits.append(commit)
        return active_commits

    def _day_folders(self, before: int | None, days: Container[int]) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in self.folders(before)
            for name in SharedPath(self.spark, folder).children()
            if name.startswith("day=") and int(name.removeprefix("day=")) in days
        ]

    def _load(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _load_ranges(
        self, folders: Sequence[str], column: str, ranges: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Load `folders` with range predicates on `column`. Files written without that column are read in full."""
        predicates = [
            col(column).between(*bounds)
            for bounds in _merge_ranges(_MAX_RANGES, ranges)
        ]
        df = self._load(folders, StructType(list(self.schema)).add(column, "long"))
        return df.filter(reduce(or_, predicates, isnull(column))).drop(column)

    def _hash(self) -> Column:
        return xxhash64(
            *[col(name).cast(self.schema[name].dataType) for name in self._hash_of]
        )

    def _at(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{relative_path}")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a changelog.

    Each batch writes only changed rows. Reads return each key's row from the latest batch or, if a
    `version` column is set, the row with the highest version. With `day_of` or `hashed`, lookups
    scan only the day partitions or Parquet pages that may contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        version: str | None = None,
        day_of: str | None = None,
        hashed: bool = False,
    ):
        if day_of and day_of not in keys:
            raise ValueError(
                f"{day_of} must be part of the key for the table to be filed by it"
            )
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._order = [version, "batch_id"] if version else ["batch_id"]
        self._day_of = day_of
        self._hashed = hashed
        log_schema = (
            StructType(list(self.schema))
            .add("batch_id", "long")
            .add("deleted", "boolean")
        )
        self.log = BatchTable(
            spark, path, log_schema, day_of=day_of, hash_of=self.keys if hashed else ()
        )

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        *,
        deletes: DataFrame | None = None,
        progress: dict | None = None,
    ) -> None:
        """Upsert `df` and delete the keys in `deletes`. Each key may appear at most once across both.

        `progress` is committed atomically with the batch, for writers that need to checkpoint their position.
        """
        changes_df = df.withColumn("deleted", lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        note = {"keys": self.keys, "order": self._order, "progress": progress or {}}
        self.log.append(
            batch_id,
            changes_df.withColumn("batch_id", lit(batch_id)),
            note,
            condense=self._condensed,
        )

    def add(
        self, batch_id: int, increments: DataFrame, *, progress: dict | None = None
    ) -> None:
        """Add `increments` to the non-key columns, starting from 0 for new keys."""
        sum_exprs = sum_columns(
            *[name for name in self.schema.names if name not in self.keys]
        )
        totals_df = increments.groupBy(*self.keys).agg(*sum_exprs)
        with scratch_scope():
            if self.log.folders(before=batch_id):
                totals_df = materialize(totals_df)
                totals_df = (
                    self.lookup(totals_df, before=batch_id)
                    .unionByName(totals_df)
                    .groupBy(*self.keys)
                    .agg(*sum_exprs)
                )
            self.upsert(batch_id, totals_df, progress=progress)

    def progress(self, before: int | None = None) -> dict:
        """Return the progress committed by the latest batch, or by the latest one `before` a batch."""
        return self.log.last_note(before).get("progress", {})

    def read(
        self, *, before: int | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot `before` a batch, optionally restricted to `days`."""
        return self._resolve(self.log.read(before=before, days=days), before)

    def lookup(self, keys_df: DataFrame, *, before: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`."""
        if self._hashed:
            changes_df = self.log.read_alike(keys_df, before=before)
        else:
            changes_df = self.log.read(
                before=before,
                days=days_in(keys_df, self._day_of) if self._day_of else None,
            )
        return self._resolve(
            changes_df.join(
                keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
            ),
            before,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows upserted by a recent batch."""
        return (
            self.log.read_batch(batch_id)
            .filter("NOT deleted")
            .select(*self.schema.names)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return get_latest_per_key(changes_df, self.keys, self._order)

    def _condensed(self, changes_df: DataFrame, first_batch_id: int) -> DataFrame:
        """Compact to the latest change per key, keeping only tombstones that mask a row from before `first_batch_id`."""
        latest_df = self._latest(changes_df)
        if changes_df.filter("deleted").isEmpty():
            return latest_df
        tombstones_df = latest_df.filter("deleted")
        previous_df = self.read(
            before=first_batch_id,
            days=days_in(tombstones_df, self._day_of) if self._day_of else None,
        )
        join_condition = [
            tombstones_df[name].eqNullSafe(previous_df[name]) for name in self.keys
        ]
        return latest_df.filter("NOT deleted").unionByName(
            tombstones_df.join(previous_df, join_condition, "left_semi")
        )

    def _resolve(self, changes_df: DataFrame, before: int | None) -> DataFrame:
        latest_df = (
            self._latest(changes_df)
            if len(self.log.folders(before)) > 1
            else changes_df
        )
        return latest_df.filter("NOT deleted").select(*self.schema.names)


def days_in(df: DataFrame, ts: str, margin_seconds: float = 0) -> set[int]:
    """Return the day numbers covered by the `ts` values in `df`, each padded by `margin_seconds` on both sides."""
    timestamp = col(ts).cast("timestamp_ntz")
    first_day, last_day = (
        day_number(timestamp + to_interval(offset))
        for offset in (-margin_seconds, margin_seconds)
    )
    return {
        day
        for (day,) in df.select(explode(sequence(first_day, last_day)))
        .distinct()
        .collect()
    }


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a scratch folder for tables that need not outlive the application."""
    return str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at `path` with `df` and read it back."""
    table = BatchTable(df.sparkSession, path, df.schema.toNullable())
    table.replace(table.next_batch_id(), df)
    return table.read()


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of any table written by this library's jobs."""
    folders = BatchTable(spark, str(path), StructType()).folders()
    if not folders:
        # Output from Spark's built-in streaming file sink is plain Parquet.
        if "_spark_metadata" in SharedPath(spark, str(path)).children():
            return spark.read.parquet(str(path))
        raise FileNotFoundError(f"no job has finished writing anything to {path}")

    manifest = _manifest(spark, folders[0])
    df = BatchTable(spark, str(path), StructType.fromJson(manifest["schema"])).read()
    note = manifest["note"]
    if "keys" not in note:
        return df
    return (
        get_latest_per_key(df, note["keys"], note["order"])
        .filter("NOT deleted")
        .drop("batch_id", "deleted")
    )


def _has_enough_rows_per_day_file(df: DataFrame) -> bool:
    """Return whether writing one file per task and `day` would average at least `_ROWS_PER_FILE` rows per file."""
    rows_per_file_df = (
        df.select(spark_partition_id().alias("task"), "day")
        .groupBy("task", "day")
        .count()
    )
    return bool(rows_per_file_df.agg(avg("count") >= _ROWS_PER_FILE).first()[0])


def _collect_time_ranges(
    df: DataFrame, ts: str, margin_micros: int
) -> list[tuple[int, int]]:
    """Return sorted (min, max) epoch-microsecond ranges, one per non-empty hour, padded by `margin_micros`."""
    ts_micros = epoch_micros(col(ts).cast("timestamp_ntz"))
    ranges_df = df.groupBy(slot_start(ts_micros, to_micros(SECONDS_PER_HOUR))).agg(
        F.min(ts_micros) - margin_micros, F.max(ts_micros) + margin_micros
    )
    return sorted((start, end) for _, start, end in ranges_df.collect())


def _merge_ranges(
    max_ranges: int, ranges: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `max_ranges`, splitting only at the widest gaps."""
    splits = sorted(
        sorted(range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0])[
            : max_ranges - 1
        ]
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ranges)])
        if ranges
    ]


def _manifest(spark: SparkSession, folder: str) -> dict:
    return json.loads(SharedPath(spark, f"{folder}/{_MANIFEST}").read_text())


def _conform_column(field: StructField) -> Column:
    value = col(field.name).cast(field.dataType)
    if field.nullable:
        return value
    return coalesce(value, raise_error(f"{field.name} must not be null")).alias(
        field.name
    )
