"""Incrementally maintained tables with idempotent batch writes.

Plain Parquet has neither transactions nor ``MERGE``. Each batch is written to its own directory,
which is committed once Spark writes its ``_SUCCESS`` marker. A job that reads state only from earlier
batches can therefore retry a batch that failed at any point and produce the same rows.

Tables that support key lookups are sorted by ``_bucket``, a hash of the key. For a small batch, a bucket
filter is pushed down to the scan, which then skips the row groups and pages of all other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from boughline.operators.relational import semi_join, latest_per_key, skew_safe_join
from boughline.scratch import COMPACT, materialize_with_range
from boughline.sources.folders import Folder
from boughline.sources.tables import empty_table

COMPACT_EVERY = 16
BUCKETS = 1 << 16
# Above this many keys, few row groups can be skipped, so lookups fall back to a full scan and join.
LOOKUP_KEYS = 2048
# Bloom filter size. It is stored as one row per 64-bit word, so at most SIEVE_BITS / 64 rows for any key count.
SIEVE_BITS = 1 << 25


class LookupKeys:
    """The keys that a batch looks up. Small key sets are pushed down as a scan filter."""

    def __init__(self, keys_df: DataFrame) -> None:
        self.rows = keys_df
        self._digest = f"sha2(to_json(array({', '.join(f'string({name})' for name in keys_df.columns)})), 256)"

    @cached_property
    def hashes(self) -> dict[str, int] | None:
        """A mapping of key digest to bucket, or None if there are more than ``LOOKUP_KEYS`` rows."""
        key_hashes = self.rows.selectExpr(
            self._digest, _bucket(self.rows.columns[0])
        ).take(LOOKUP_KEYS + 1)
        return dict(key_hashes) if len(key_hashes) <= LOOKUP_KEYS else None

    def as_filter(self) -> str:
        """Return a SQL predicate for a small key set. Its bucket condition can be pushed down to Parquet."""
        buckets = ", ".join(map(str, set(self.hashes.values())))
        digests = ", ".join(map(repr, self.hashes))
        return f"_bucket IN ({buckets}) AND {self._digest} IN ({digests})"

    def sieve(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without shuffling it, using a single-hash Bloom filter on the first key column."""
        bit_index = f"pmod(xxhash64(string({self.rows.columns[0]})), {SIEVE_BITS})"
        word_index = f"{bit_index} div 64"
        mask = f"shiftleft(1L, int({bit_index} % 64))"
        bitmap = self.rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _marks")
        )
        return df.join(
            F.broadcast(bitmap),
            F.expr(f"_word = {word_index} AND (_marks & {mask}) <> 0"),
            "left_semi",
        )


KeyFilter = DataFrame | LookupKeys | None


class _Part(NamedTuple):
    """A table part: one batch at level 0, or a compaction of all lower-level parts up to that batch."""

    batch: int
    level: int = 0

    @classmethod
    def marked_by(cls, marker_path: str) -> _Part:
        return cls(*map(int, marker_path.split("/")[-2].split("=")[1].split("_")))

    @property
    def name(self) -> str:
        return (
            f"compacted={self.batch}_{self.level}"
            if self.level
            else f"batch={self.batch}"
        )


class _PartFolder:
    """A directory of write-once parts, clustered by the hash bucket of ``key`` if one is given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self._key = key
        self._folder = Folder(spark, path)
        self._columns = StructType.fromDDL(schema).names
        self._written_here: set[_Part] = set()

    def parts(self, before: int | None = None) -> list[_Part]:
        """List the committed parts that cover each batch ID below ``before`` exactly once, oldest first."""
        return _current(_list_committed_parts(self._folder), before)

    def read(self, parts: Sequence[_Part], matching: KeyFilter = None) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._schema)
        if matching is None:
            return self._scan(parts).drop("_bucket")
        keys = matching if isinstance(matching, LookupKeys) else LookupKeys(matching)
        if keys.rows.columns[0] != self._key or keys.hashes is None:
            return semi_join(self.read(parts), keys.rows)
        return (
            self._scan(parts).filter(keys.as_filter()).drop("_bucket")
            if keys.hashes
            else self.read([])
        )

    def write(self, part: _Part, df: DataFrame) -> DataFrame:
        """Write the part unless it is already committed, and return its stored rows."""
        if not self._folder.contains(f"{part.name}/_SUCCESS"):
            writer = (
                self._laid_out(part, df.select(*self._columns))
                .write.mode("overwrite")
                .format(self._format)
            )
            writer = writer.options(**COMPACT) if self._format == "parquet" else writer
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(self._path_of(part))
            self._written_here.add(part)
        return self.read([part])

    def due_for_compaction(self, before: int) -> list[_Part]:
        """Return the parts of the first level at the compaction threshold. Each row is rewritten once per level."""
        levels = (
            list(parts)
            for _, parts in groupby(self.parts(before), key=lambda part: part.level)
        )
        return next((parts for parts in levels if len(parts) >= COMPACT_EVERY), [])

    def compact(self, parts: Sequence[_Part], df: DataFrame) -> None:
        """Write ``df`` as one part superseding ``parts``, which are retained for readers until the next compaction."""
        self.keep_only(self.parts())
        self.write(_Part(parts[-1].batch, parts[0].level + 1), df)

    def keep_only(self, active_parts: Sequence[_Part]) -> None:
        """Delete parts written by this instance, except ``active_parts``. Parts from earlier runs are never deleted."""
        for part in self._written_here.difference(active_parts):
            Folder(self._spark, self._path_of(part)).remove()
            self._written_here.remove(part)

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.format(self._format).schema(
            self._schema + (", _bucket int" if self._key else "")
        )
        return reader.option("recursiveFileLookup", "true").load(
            [self._path_of(part) for part in parts]
        )

    def _laid_out(self, part: _Part, df: DataFrame) -> DataFrame:
        """Range-partition seed and compacted parts by bucket, or by the first column if the table has no key."""
        df, sort_col = (
            (df.selectExpr("*", _bucket(self._key)), "_bucket")
            if self._key
            else (df, self._columns[0])
        )
        if part.level or part.batch < 0:
            return df.repartitionByRange(
                sort_col, F.xxhash64(*self._columns)
            ).sortWithinPartitions(sort_col)
        return df.sortWithinPartitions(sort_col) if self._key else df

    def _path_of(self, part: _Part) -> str:
        return f"{self._path}/{part.name}"


class BatchLog:
    """An append-only output log. Its files are never rewritten, so readers can consume it incrementally."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        key: str | None = None,
    ) -> None:
        self._folder = _PartFolder(spark, path, schema, file_format, key)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        return self._folder.write(_Part(batch_id), df)

    def read(self, before: int | None = None, matching: KeyFilter = None) -> DataFrame:
        """Read the log, optionally filtered to batch IDs below ``before`` and keys in ``matching``."""
        return self._folder.read(self._folder.parts(before), matching)

    def read_sieved(self, before: int, keys: LookupKeys) -> DataFrame:
        """Return all rows matching ``keys`` without shuffling the log. The result may include false positives."""
        return (
            keys.sieve(self.read(before))
            if keys.hashes is None
            else self.read(before, keys)
        )


class CompactingLog(BatchLog):
    """A log that is read in every batch, compacted to keep its directory count logarithmic in the batch count.

    Lookups use its ``key`` or, if it has none, a range filter on its first column.
    """

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        written = super().append(df, batch_id)
        if parts := self._folder.due_for_compaction(batch_id):
            self._folder.compact(parts, self._folder.read(parts))
        return written


class MergeTable:
    """A merge-on-read table in which each batch upserts or deletes rows by ``keys``.

    Each batch writes only its changes, which are merged with earlier ones at read time. Lookups use
    the hash bucket of the first key or, if that key is a timestamp, a range filter.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        key = (
            None
            if StructType.fromDDL(schema)[keys[0]].dataType == TimestampType()
            else keys[0]
        )
        self._folder = _PartFolder(
            spark, path, f"{schema}, _batch bigint, _deleted boolean", key=key
        )
        self.keys = list(keys)

    def seed(self, df: DataFrame) -> None:
        """Write a new table's initial snapshot, which precedes batch 0."""
        self._folder.write(_Part(-1), _with_change_metadata(df, -1))

    def is_seeded(self) -> bool:
        """Return whether the table has any committed parts."""
        return bool(self._folder.parts())

    def next_batch(self) -> int:
        """Return the batch ID that follows the last merged batch."""
        return max((part.batch + 1 for part in self._folder.parts()), default=0)

    def merge(
        self,
        upserts: DataFrame,
        batch_id: int,
        delete: DataFrame | None = None,
        expired: Column | None = None,
    ) -> DataFrame:
        """Apply a batch unless it is already committed, and return its stored ``upserts``.

        A key may occur at most once across ``upserts`` and ``delete``. If ``expired`` is given, any
        compaction that is due rewrites the whole table and drops the rows matching that predicate.
        """
        changes = _with_change_metadata(upserts, batch_id)
        if delete is not None:
            tombstones = _with_change_metadata(
                delete.select(*self.keys), batch_id, deleted=True
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._folder.write(_Part(batch_id), changes)
        if parts := self._folder.due_for_compaction(batch_id):
            prior_parts = self._folder.parts(batch_id)
            if expired is None and parts != prior_parts:
                self._folder.compact(parts, self._newest(parts))
            else:
                snapshot = (
                    self.read(batch_id)
                    if expired is None
                    else self.read(batch_id).filter(~expired)
                )
                self._folder.compact(
                    prior_parts, _with_change_metadata(snapshot, prior_parts[-1].batch)
                )
        return _drop_tombstones(written)

    def read(self, before: int | None = None, matching: KeyFilter = None) -> DataFrame:
        """Return a snapshot of the table, optionally limited to batch IDs below ``before``.

        ``matching`` holds a subset of the key columns and acts as a semi-join filter. It is applied
        first, so the rest of the table is never merged.
        """
        parts = self._folder.parts(before)
        if len(parts) < 2:
            return _drop_tombstones(self._folder.read(parts, matching))
        if matching is not None:
            return _drop_tombstones(self._newest(parts, matching))
        changes = self._newest(parts[1:])
        unchanged = skew_safe_join(
            self._folder.read(parts[:1]),
            changes.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return _drop_tombstones(unchanged.unionByName(changes))

    def _newest(self, parts: Sequence[_Part], matching: KeyFilter = None) -> DataFrame:
        return latest_per_key(self._folder.read(parts, matching), self.keys, ["_batch"])


class SummaryTable(MergeTable):
    """A table of running aggregates by key. ``totals`` maps column names to SQL aggregate expressions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **totals: str,
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self._totals = [
            F.expr(f"{agg_expr} AS {name}") for name, agg_expr in totals.items()
        ]

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the stored aggregates for its keys, and return the updated totals.

        The scan skips stored files outside the batch's range of the first key, typically a timestamp.
        """
        batch_totals, in_range = materialize_with_range(self._combine(df), self.keys[0])
        stored_totals = self.read(
            batch_id, matching=batch_totals.select(*self.keys)
        ).filter(in_range)
        return self.merge(
            self._combine(stored_totals.unionByName(batch_totals)), batch_id
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self._totals)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the part directories superseded by a committed compaction, for all tables at or below ``path``."""
    folder = Folder(spark, path)
    parts = _list_committed_parts(folder)
    superseded_parts = sorted(set(parts).difference(_current(parts)))
    subfolders = (name for name in folder.subfolders() if "=" not in name)
    return [
        *(f"{path}/{part.name}" for part in superseded_parts),
        *(
            part_path
            for name in subfolders
            for part_path in list_superseded_folders(spark, f"{path}/{name}")
        ),
    ]


def _bucket(key: str) -> str:
    return f"pmod(hash({key}), {BUCKETS}) AS _bucket"


def _list_committed_parts(folder: Folder) -> list[_Part]:
    return [
        _Part.marked_by(marker)
        for marker in folder.find("{batch,compacted}=*/_SUCCESS")
    ]


def _current(parts: Sequence[_Part], before: int | None = None) -> list[_Part]:
    active_parts: list[_Part] = []
    for part in sorted(parts, reverse=True):
        if (before is None or part.batch < before) and (
            not active_parts or part.level >= active_parts[-1].level
        ):
            active_parts.append(part)
    return active_parts[::-1]


def _with_change_metadata(
    df: DataFrame, batch_id: int, deleted: bool = False
) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS _batch", f"{deleted} AS _deleted")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop("_batch", "_deleted")
