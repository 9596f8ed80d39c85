"""Parquet tables that support overwrites, appends and upserts alongside concurrent readers.

Each write goes to a new numbered subdirectory and is committed by adding a marker file, so a failed
write leaves the table unchanged. Appends are idempotent: one that repeats an earlier tag, such as a
replayed micro-batch, is skipped. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlore.operators.merge import latest_per_key, merge_newer
from visitlore.sources.files import Folder
from visitlore.sources.workspace import PARQUET_OPTIONS

_COMMIT_MARKER = "_COMMITTED"
_PART_NAME_PATTERN = re.compile(r"v(\d+)-from(\d+)-(.+)")


class TablePart(NamedTuple):
    """The output of one write. Supersedes all earlier parts numbered ``first`` or higher."""

    name: str
    number: int
    first: int
    tag: str


class StoredTable:
    """A table stored as the union of its active parts.

    ``schema`` is needed only to read a table that was never written. Once there are ``max_parts``
    parts, the small recent ones are compacted before the next append. ``note`` is stored as commit
    metadata with this instance's writes and survives compaction. Filters on sorted data skip whole
    pages, so use a low ``rows_per_page`` for tables that serve selective reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        max_parts: int = 12,
        note: str = "",
        rows_per_page: int | None = None,
    ):
        self.spark = spark
        self.note = note
        self.folder = Folder(spark, path)
        self._schema = schema
        self._max_parts = max_parts
        self._written_here: set[str] = set()
        self._file_options = dict(PARQUET_OPTIONS)
        if rows_per_page:
            self._file_options["parquet.page.row.count.limit"] = rows_per_page
            self._file_options["parquet.page.size.row.check.min"] = min(
                100, rows_per_page
            )

    def exists(self) -> bool:
        return bool(self._parts())

    def required(self) -> Self:
        """Return this table, or raise if it was never written rather than let it read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return self

    def has(self, tag: str) -> bool:
        return any(part.tag == tag for part in self._parts())

    def version(self) -> int:
        """Return the table version, which increases with every write."""
        return max((part.number for part in self._parts()), default=0)

    def last_tag(self) -> str | None:
        return next((part.tag for part in reversed(self._parts())), None)

    def notes(self) -> set[str]:
        return {
            self.folder.read_text(f"{part.name}/{_COMMIT_MARKER}")
            for part in self._parts()
        }

    def last_note(self) -> str:
        """Return the latest non-empty commit note, or an empty string if there is none."""
        notes = (
            self.folder.read_text(f"{part.name}/{_COMMIT_MARKER}")
            for part in self._parts()[::-1]
        )
        return next(filter(None, notes), "")

    def read(self) -> DataFrame:
        return self._combine(self._parts())

    def written_by(self, tag: str) -> DataFrame:
        """Return the rows that the latest micro-batch wrote under its tag."""
        return self._scan([part for part in self._parts() if part.tag == tag])

    def newest_write(self) -> DataFrame:
        return self._scan(self._parts()[-1:])

    def replace(self, df: DataFrame, tag: str = "whole") -> None:
        self._remove_own_superseded()
        self._write(df, tag, is_oldest=True, first=0)

    def append(self, df: DataFrame, tag: str) -> None:
        """Append rows, unless a write with this tag is already committed."""
        parts = self._parts()
        if any(part.tag == tag for part in parts):
            return
        if len(parts) >= self._max_parts:
            self._fold(self._recent(parts))
        self._write(df, tag, is_oldest=not parts)

    def compact(self) -> None:
        """Compact all parts into one to minimize read cost."""
        if len(parts := self._parts()) > 1:
            self._fold(parts)

    def superseded(self) -> list[str]:
        """Return paths of superseded and uncommitted parts, which a retention job may delete."""
        active_parts = set(self._parts())
        return [
            f"{self.folder.path}/{part.name}"
            for part in self._listed()
            if part not in active_parts
        ]

    def _combine(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._scan(parts)

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        return self._scan_paths([part.name for part in parts])

    def _scan_paths(self, names: Sequence[str]) -> DataFrame:
        if self._schema is None:
            latest_path = f"{self.folder.path}/{self.required()._parts()[-1].name}"
            self._schema = self.spark.read.parquet(latest_path).schema
        paths = [f"{self.folder.path}/{name}" for name in names]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _listed(self) -> list[TablePart]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            TablePart(match[0], int(match[1]), int(match[2]), match[3])
            for match in matches
        ]

    def _parts(self) -> list[TablePart]:
        """Return the active (committed and not superseded) parts, oldest first."""
        active_parts: list[TablePart] = []
        for part in reversed(self._listed()):
            is_superseded = active_parts and part.number >= active_parts[-1].first
            if not is_superseded and self.folder.exists(
                f"{part.name}/{_COMMIT_MARKER}"
            ):
                active_parts.append(part)
        return active_parts[::-1]

    def _recent(self, parts: Sequence[TablePart]) -> Sequence[TablePart]:
        """Select parts to compact: the newer half, then older ones no larger than the total so far.

        Size-tiered compaction rewrites a row a logarithmic number of times over the table's life.
        """
        sizes = [self.folder.size(part.name) for part in parts]
        start = (len(parts) - 1) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return parts[start:]

    def _fold(self, parts: Sequence[TablePart]) -> None:
        self._remove_own_superseded()
        is_oldest = parts[0] == self._parts()[0]
        with self._new_part(
            parts[-1].tag, self.last_note(), parts[0].first
        ) as part_name:
            self._save(self._combine(parts), part_name, is_oldest, is_folded=True)

    def _remove_own_superseded(self) -> None:
        """Delete superseded parts written by this instance.

        Cleanup lags by one overwrite or compaction, so in-flight readers have time to finish.
        """
        for part_name in self._written_here - {part.name for part in self._parts()}:
            self.folder.remove(part_name)
            self._written_here.remove(part_name)

    def _write(
        self, df: DataFrame, tag: str, is_oldest: bool, first: int | None = None
    ) -> None:
        with self._new_part(tag, self.note, first) as part_name:
            self._save(df, part_name, is_oldest, is_folded=False)
        self._schema = self._schema or df.schema

    @contextmanager
    def _new_part(self, tag: str, note: str, first: int | None) -> Iterator[str]:
        """Yield a new part's directory name, and commit the part if the block succeeds."""
        version = 1 + max((part.number for part in self._listed()), default=0)
        yield (
            part_name := f"v{version:010d}-from{version if first is None else first}-{tag}"
        )
        self.folder.create_text(f"{part_name}/{_COMMIT_MARKER}", note)
        self._written_here.add(part_name)

    def _save(
        self, df: DataFrame, part_name: str, is_oldest: bool, is_folded: bool
    ) -> None:
        df = df.hint("rebalance") if is_folded else df
        df.write.options(**self._file_options).parquet(
            f"{self.folder.path}/{part_name}"
        )


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the highest ``seq`` per key, regardless of write order.

    Each write must have one row per key, with ``seq`` and ``deleted`` columns. Ties on ``seq`` go
    to the later write. Appending never reads the table, so its cost is independent of table size.
    Deleted rows are kept as tombstones so that late-arriving older writes cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], **options):
        super().__init__(spark, path, **options)
        self.key = tuple(key)

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding tombstones."""
        return self.read().filter("NOT deleted").drop("deleted")

    def since(self, version: int) -> DataFrame | None:
        """Return a superset of the rows written after ``version``, or None if overwritten since."""
        newer_parts = [part for part in self._parts() if part.number > version]
        return (
            self._combine(newer_parts)
            if all(part.first for part in newer_parts)
            else None
        )

    def history(self) -> DataFrame:
        """Return each key's current row and any older versions not yet removed by compaction."""
        return self._scan(self._parts())

    def _combine(self, parts: Sequence[TablePart]) -> DataFrame:
        if len(parts) < 2:
            return self._scan(parts)
        base_df = self._scan_oldest(parts[0])
        updates_df = self._scan(parts[1:])
        if parts[2:]:
            with_path_df = updates_df.withColumn("_part", F.col("_metadata.file_path"))
            updates_df = latest_per_key(with_path_df, self.key, F.desc("_part")).drop(
                "_part"
            )
        return self._merged(base_df, updates_df)

    def _scan_oldest(self, part: TablePart) -> DataFrame:
        return self._scan([part])

    def _merged(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_newer(base_df, updates_df, self.key)


def as_initial_snapshot(df: DataFrame) -> DataFrame:
    """Add the ``KeyedTable`` columns, with a null ``seq`` so that any change takes precedence."""
    return df.selectExpr("*", "CAST(NULL AS bigint) AS seq", "false AS deleted")


def save(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at ``path`` and return the written rows."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
