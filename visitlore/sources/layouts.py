"""Physical layouts for keyed tables: bucketed for joins, or sorted for lookups."""

from __future__ import annotations

import json
import math
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.operators.balance import (
    fits_broadcast,
    input_bytes,
    join_with_skew_handling,
)
from visitlore.operators.merge import latest_per_key, merge_newer
from visitlore.sources.files import Folder
from visitlore.sources.pruning import (
    BUCKET_SORT_KEY_COLUMN,
    IdSet,
    is_exact_filter,
    in_ranges,
    named,
    compute_bucket_sort_key,
    enable_in_list_pushdown,
)
from visitlore.sources.stored import KeyedTable, TablePart

_BUCKETS, _ZONES = "_BUCKETS", "_ZONES"

_INPUT_BYTES_PER_BUCKET = 32 << 20
# Approximate row growth factor from adding a document and an embedding. Buckets are sorted after
# that step, so the bucket count is scaled by this factor to keep the sort in memory.
_COMPLETION_GROWTH = 10
_UNKNOWN_SIZE = 2**63 - 1
# Up to this many files, reading every footer is cheaper than file pruning.
_SMALL_FILE_COUNT = 32


class BucketedTable(KeyedTable):
    """A keyed table whose base (oldest) part is bucketed by a single non-null key.

    On read, later writes are shuffled to match those buckets, so the base is never shuffled or
    sorted, regardless of the number of writes. Bloom filters on the key and the ``filtered`` columns
    let lookups skip row groups. Each bucket is sorted by key hash, so a lookup on the ``locatable``
    rows reads one Parquet page per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        filtered: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, [key], rows_per_page=256, **options)
        enable_in_list_pushdown(spark)
        self._file_options["parquet.block.size"] = 16 << 20
        for column in (key, *filtered):
            self._file_options[f"parquet.bloom.filter.expected.ndv#{column}"] = 50_000
            self._file_options[f"parquet.enable.dictionary#{column}"] = "false"
        self._file_options[f"parquet.enable.dictionary#{BUCKET_SORT_KEY_COLUMN}"] = (
            "false"
        )

    def locatable(self) -> DataFrame:
        """Like ``read``, plus the sort key that ``pruning.filter_by_keys`` uses to skip pages."""
        schema = f"{self.history().schema.toDDL()}, {BUCKET_SORT_KEY_COLUMN} bigint"
        return BucketedTable(
            self.spark, self.folder.path, *self.key, schema=schema
        ).read()

    def joinable(self) -> DataFrame:
        """Like ``current``, but a single-part table needs no shuffle when joined on the key."""
        if len(parts := self._parts()) != 1:
            return self.current()
        return self._scan_oldest(parts[0]).filter("NOT deleted").drop("deleted")

    def replace_with(
        self, rows: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like ``replace``, but apply ``enrich`` after repartitioning to reduce shuffle size."""
        self._remove_own_superseded()
        with self._new_part("whole", self.note, first=0) as name:
            self._save_in_buckets(rows, name, enrich, _COMPLETION_GROWTH)

    def _save(
        self, rows: DataFrame, name: str, is_oldest: bool, is_folded: bool
    ) -> None:
        if is_oldest:
            return self._save_in_buckets(rows, name, lambda df: df)
        super()._save(rows, name, is_oldest, is_folded)

    def _save_in_buckets(
        self,
        rows: DataFrame,
        name: str,
        enrich: Callable[[DataFrame], DataFrame],
        growth_factor: int = 1,
    ) -> None:
        num_buckets = _compute_num_buckets(rows, growth_factor)
        partitioned = enrich(rows.repartition(num_buckets, *self.key)).withColumn(
            BUCKET_SORT_KEY_COLUMN, compute_bucket_sort_key(*self.key)
        )
        writer = partitioned.write.options(**self._file_options)
        with _temporary_table(rows.sparkSession) as table:
            bucketed_writer = writer.bucketBy(num_buckets, *self.key).sortBy(
                BUCKET_SORT_KEY_COLUMN
            )
            bucketed_writer.saveAsTable(table, "parquet", path=self._address(name))
        self.folder.create_text(f"{name}/{_BUCKETS}", str(num_buckets))

    def _scan_oldest(self, part: TablePart) -> DataFrame:
        unbucketed = super()._scan_oldest(part)
        if not self.folder.exists(bucket_count_file := f"{part.name}/{_BUCKETS}"):
            return unbucketed
        location = re.sub(r"['\\]", r"\\\g<0>", self._address(part.name))
        with _temporary_table(self.spark) as table:
            self.spark.sql(
                f"""CREATE TABLE {table} ({unbucketed.schema.toDDL()}) USING parquet
                CLUSTERED BY ({self.key[0]}) INTO {self.folder.read_text(bucket_count_file)} BUCKETS
                LOCATION '{location}'"""
            )
            return self.spark.table(table)

    def _merged(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_newer(base, updates, self.key, in_buckets=True)

    def _address(self, name: str) -> str:
        return Folder(self.spark, f"{self.folder.path}/{name}").address()


class SortedTable(KeyedTable):
    """A keyed table sorted by a numeric column, so lookups read only a few Parquet pages.

    With a ``section`` column, it holds several logical tables that can be queried in one scan.
    Parts with many files store a zone map of per-file min/max values, so most files are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sorted_by: str,
        section: str | None = None,
        rows_per_page: int = 1_024,
        rows_per_file: int = 1 << 21,
        **options,
    ):
        super().__init__(spark, path, key, rows_per_page=rows_per_page, **options)
        enable_in_list_pushdown(spark)
        self._sorted_by = sorted_by
        self._section = section or "''"
        self._order = list(dict.fromkeys(filter(None, [section, sorted_by, *key])))
        self._file_options["maxRecordsPerFile"] = rows_per_file
        self._file_options[f"parquet.enable.dictionary#{sorted_by}"] = "false"

    def versions(self, wanted: IdSet | Mapping[str, IdSet]) -> DataFrame:
        """Return the ``history`` rows matching the given ids, optionally specified per section."""
        wanted = wanted if isinstance(wanted, Mapping) else {"": wanted}
        candidates = self.versions_near(
            {section: ids.ranges for section, ids in wanted.items()}
        )
        if all(is_exact_filter(ids.ranges) for ids in wanted.values()):
            return candidates
        if len(wanted) == 1:
            # Join directly on the column so ``newest`` and later joins can reuse the partitioning.
            [ids] = wanted.values()
            lookups = {self._sorted_by: ids.rows.toDF(self._sorted_by)}
            return join_with_skew_handling(
                candidates, ", ".join(self.key), lookups, "left_semi"
            ).select(candidates.columns)
        keys = named({section: ids.rows for section, ids in wanted.items()})
        join_key_expr = (
            f"struct({self._section} AS name, {self._sorted_by} AS id) AS _sought"
        )
        lookups = {"_sought": keys.selectExpr("struct(name, id) AS _sought")}
        matched = join_with_skew_handling(
            candidates.selectExpr("*", join_key_expr),
            ", ".join(self.key),
            lookups,
            "left_semi",
        )
        return matched.drop("_sought")

    def versions_near(
        self, ranges: Mapping[str, np.ndarray], include_nulls: bool = False
    ) -> DataFrame:
        """Return the ``history`` rows in each section's ranges; may also include nearby rows."""
        ranges = {
            section: section_ranges
            for section, section_ranges in ranges.items()
            if len(section_ranges)
        }

        def build_section_filter(section: str) -> Column:
            predicate = in_ranges(self._sorted_by, ranges[section])
            predicate = (
                predicate | F.isnull(self._sorted_by) if include_nulls else predicate
            )
            return (F.expr(self._section) == section) & predicate

        paths = [
            path
            for part in self._parts()
            for path in self._paths(part, ranges, include_nulls)
        ]
        return self._scan_paths(paths).filter(
            reduce(or_, map(build_section_filter, ranges), F.lit(False))
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Given all versions of some keys, return the latest row per key, excluding deleted keys."""
        return latest_per_key(versions, self.key).filter("NOT deleted").drop("deleted")

    def lookup(self, wanted: IdSet | Mapping[str, IdSet]) -> DataFrame:
        """Return the ``current`` rows matching the given ids."""
        return self.newest(self.versions(wanted))

    def _save(
        self, rows: DataFrame, name: str, is_oldest: bool, is_folded: bool
    ) -> None:
        """Write a sorted part. Small tables skip range partitioning: each section fits one task."""
        is_base_or_compacted = is_oldest or is_folded
        if is_base_or_compacted and not fits_broadcast(rows):
            sorted_rows = rows.sort(*self._order)
        else:
            partitioned = (
                rows.repartition(F.expr(self._section))
                if is_base_or_compacted
                else rows
            )
            sorted_rows = partitioned.sortWithinPartitions(*self._order)
        super()._save(sorted_rows, name, is_oldest, is_folded=False)
        written = self.spark.read.schema(rows.schema).parquet(
            f"{self.folder.path}/{name}"
        )
        if len(written.inputFiles()) > _SMALL_FILE_COUNT:
            sort_column = F.col(self._sorted_by)
            zone_map = written.groupBy(
                "_metadata.file_name", F.expr(self._section)
            ).agg(
                F.min(sort_column), F.max(sort_column), F.bool_or(sort_column.isNull())
            )
            self.folder.create_text(f"{name}/{_ZONES}", json.dumps(zone_map.collect()))

    def _paths(
        self, part: TablePart, ranges: Mapping[str, np.ndarray], include_nulls: bool
    ) -> list[str]:
        if not self.folder.exists(zone_map_file := f"{part.name}/{_ZONES}"):
            return [part.name]
        zone_map = json.loads(self.folder.read_text(zone_map_file))
        matching_paths = {
            f"{part.name}/{file}"
            for file, section, *bounds, has_null in zone_map
            if section in ranges
            and (include_nulls and has_null or _overlaps(ranges[section], *bounds))
        }
        return sorted(matching_paths)


def _compute_num_buckets(rows: DataFrame, growth_factor: int) -> int:
    """Return a power-of-two bucket count, so the buckets' sort key ranges do not overlap."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    buckets_by_size = math.ceil(growth_factor * size_bytes / _INPUT_BYTES_PER_BUCKET)
    if size_bytes >= _UNKNOWN_SIZE:
        buckets_by_size = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    target_buckets = max(buckets_by_size, spark.sparkContext.defaultParallelism)
    return 1 << min(max_buckets.bit_length() - 1, (target_buckets - 1).bit_length())


def _overlaps(ranges: np.ndarray, min_value: int | None, max_value: int | None) -> bool:
    index = len(ranges) if min_value is None else bisect_left(ranges[:, 1], min_value)
    return index < len(ranges) and ranges[index, 0] <= max_value


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only tracks bucketing through the catalog.

    The table is dropped on exit, but its data files remain.
    """
    name = f"visitlore_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
