"""Read and write WACZ-style web archives: ZIP files of stored WARC members and CDXJ indexes.

Reading takes two steps. ``read_index`` parses each package's central directory and indexes into a
DataFrame of byte ranges, which can be filtered or joined. ``read_records`` then fetches only those
ranges, distributing a large package across many tasks. Packages are never extracted to disk.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitlore.functions.binding import unique_column_name
from visitlore.llm import warc, zip_directory
from visitlore.llm.frames import null_to_empty, get_shuffle_partitions, stage
from visitlore.operators.balance import join_with_skew_handling
from visitlore.sources.files import Folder

ID_FIELD = "WARC-Source-ID"

_MEMBER_BYTES, _MEMBERS_PER_PACKAGE = 16 << 20, 64
_RANGE_BYTES_PER_TASK = 2 << 20
_BATCH_BYTES = 4 << 20
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdx.gz", ".cdxj", ".cdxj.gz")
# Errors caused by corrupt data. Storage errors propagate so that Spark retries the task.
_CORRUPTION_ERRORS = (
    ValueError,
    KeyError,
    EOFError,
    struct.error,
    zlib.error,
    gzip.BadGzipFile,
)

_RANGES_SCHEMA = pa.schema(
    dict.fromkeys(["path", "member", "url"], pa.string())
    | dict.fromkeys(["method", "offset", "length"], pa.int64())
    | {"error": pa.string()}
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(["path", "record_type", "record_id", "refers_to", "url"], pa.string())
    | {
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to packages in a new shared folder; return their ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ID becomes a response record and the others become revisit records. Null IDs sort first, null
    pages are written as empty, null URLs become ``about:blank``, and duplicate rows produce
    identical records. Pages are never split, empty input produces no packages, and other columns
    are ignored.

    The paths are saved as a ``manifest`` table in the folder. It lists only packages from
    successful tasks, so partial output from a lost executor is never read. As in Spark, a folder
    without a URI scheme resolves to the cluster's default file system.
    """
    target_uri = F.coalesce(url, F.lit("about:blank"))
    payload = null_to_empty(html).cast("binary")
    rows = pages.select(id_column, target_uri, payload).toDF("id", "url", "payload")
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    source = F.struct("id", "url", "content")
    duplicate_payloads = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(source).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = join_with_skew_handling(
        rows,
        "id",
        {"content": stage(duplicate_payloads.drop("copies"), "shared-payloads")},
    )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = F.col("original") != source
    fields = {
        "WARC-Type": F.when(is_revisit, warc.REVISIT).otherwise(warc.RESPONSE),
        "WARC-Record-ID": _record_id(source),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), warc.payload_digest("payload")),
        "WARC-Profile": F.when(is_revisit, warc.IDENTICAL_PAYLOAD),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        ID_FIELD: F.col("id").cast("string"),
    }
    records = joined.select(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "fields"
        ),
        F.length("payload").alias("payload_bytes"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("body"),
    )
    folder = Folder(pages.sparkSession, folder).address()
    manifest_path = f"{folder}/manifest"
    records.mapInArrow(partial(_write, folder=folder), "path string").write.parquet(
        manifest_path
    )
    return pages.sparkSession.read.schema("path string").parquet(manifest_path)


def read_index(packages: DataFrame) -> DataFrame:
    """Return the ``offset`` and ``length`` of every indexed record in each distinct ``path``.

    An unindexed or ZIP-compressed WARC member is returned as a single range with a null ``url``. A
    corrupt central directory or index produces a row with ``error`` set. Paths without a URI scheme
    are resolved as in Spark. Null paths and empty input produce no rows; other columns are ignored.
    """
    base_uri = Folder(packages.sparkSession, ".").address()

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with _open_buffered(row["path"], base_uri) as file:
                yield from _to_record_batches(
                    _capture_corruption_errors(_find_record_ranges(file), row["path"]),
                    _RANGES_SCHEMA,
                )

    paths = (
        packages.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages), "path")
        .distinct()
    )
    return paths.mapInArrow(read_ranges, from_arrow_schema(_RANGES_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the records in byte ranges from ``read_index``, with all ``fields`` and the ``payload``.

    A corrupt range produces a row with ``error`` set and does not affect other ranges. Duplicate
    ranges are read again. Null paths and empty input produce no rows; other columns are ignored.
    """
    base_uri = Folder(ranges.sparkSession, ".").address()

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, file_ranges in groupby(_iter_rows(batches), lambda row: row["path"]):
            with _open_buffered(path, base_uri) as file:
                for row in file_ranges:
                    yield from (
                        [row]
                        if row["error"]
                        else _capture_corruption_errors(_parse_records(file, row), path)
                    )

    block_id = F.floor(F.col("offset") / _RANGE_BYTES_PER_TASK)
    return (
        ranges.select("path", "method", "offset", "length", "error")
        .dropna(subset="path")
        .repartition(get_shuffle_partitions(ranges), "path", block_id)
        .sortWithinPartitions("path", "offset")
        .mapInArrow(
            lambda batches: _to_record_batches(fetch_records(batches), _RECORDS_SCHEMA),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    Non-revisit records use their own values. The struct is null if a revisit's target is missing.
    """
    records = stage(records.drop("original"), "records")
    join_key = unique_column_name(records, "holder")
    is_revisit = F.col("record_type") == warc.REVISIT
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "original", F.struct(*columns)
    )
    originals = non_revisits.select(
        F.col("record_id").alias(join_key), "original"
    ).dropDuplicates([join_key])
    revisits = records.where(is_revisit).withColumn(join_key, F.col("refers_to"))
    return non_revisits.unionByName(
        join_with_skew_handling(revisits, "record_id", {join_key: originals}).drop(
            join_key
        )
    )


def _record_id(source: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record ID."""
    digest = F.md5(F.to_json(source))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    members = _build_warc_members(_iter_rows(batches))
    for first_member in members:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(posixpath.dirname(fs_path))
        with fs.open_output_stream(fs_path) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            resources, remaining_members = [], islice(members, _MEMBERS_PER_PACKAGE - 1)
            for number, member in enumerate(chain([first_member], remaining_members)):
                for name, content in _build_member_files(number, *member).items():
                    package.writestr(name, content)
                    digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
                    metadata = {"path": name, "hash": digest, "bytes": len(content)}
                    resources.append({"name": posixpath.basename(name), **metadata})
            descriptor = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(descriptor))
        yield pa.record_batch({"path": [path]})


def _build_warc_members(rows: Iterator[dict]) -> Iterator[tuple[bytearray, list[dict]]]:
    """Serialize rows into size-bounded WARC files, yielding each with its index entries."""
    content, entries = bytearray(), []
    for row in rows:
        record = warc.build_http_record(**row)
        fields = row["fields"]
        metadata = {
            "url": fields["WARC-Target-URI"],
            "digest": fields["WARC-Payload-Digest"],
        }
        byte_range = {"offset": len(content), "length": len(record)}
        entries.append({"date": fields["WARC-Date"], **metadata, **byte_range})
        content += record
        if len(content) >= _MEMBER_BYTES:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _build_member_files(
    number: int, content: bytearray, entries: list[dict]
) -> dict[str, bytes]:
    """Return a WARC member and its CDXJ index by path. Index lines sort by reversed-host URL."""
    name, lines = f"data-{number:05}.warc.gz", []
    for entry in entries:
        host, _, path = (
            warc.escape_field(entry["url"]).lower().split("://", 1)[-1].partition("/")
        )
        timestamp = "".join(filter(str.isdigit, entry.pop("date")))
        url_key = f"{','.join(reversed(host.split('.')))})/{path}"
        lines.append(
            f"{url_key} {timestamp} {json.dumps(entry | {'filename': name})}\n".encode()
        )
    return {
        f"archive/{name}": content,
        f"indexes/index-{number:05}.cdxj": b"".join(sorted(lines)),
    }


def _find_record_ranges(file: BinaryIO) -> Iterator[dict]:
    members = zip_directory.members(file)
    warc_members = [
        member for member in members if member.name.endswith(_WARC_SUFFIXES)
    ]
    members_by_name = {
        name: m for m in warc_members for name in (posixpath.basename(m.name), m.name)
    }
    indexed_members = set()
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        stream = zip_directory.open_range(
            file, index.offset, index.length, index.method
        )
        for line in warc.open_decompressed(stream):
            if line.startswith(b"!") or b" {" not in line:
                continue
            entry = json.loads(line[line.index(b" {") :])
            member = members_by_name[entry["filename"]]
            if member.method == zip_directory.STORED:
                indexed_members.add(member)
                yield {
                    "member": member.name,
                    "method": member.method,
                    "url": entry.get("url"),
                    "offset": member.offset + int(entry["offset"]),
                    "length": int(entry["length"]),
                }
    for member in warc_members:
        if member not in indexed_members:
            yield {"member": member.name, **member._asdict()}


def _parse_records(file: BinaryIO, place: dict) -> Iterator[dict]:
    stream = zip_directory.open_range(
        file, place["offset"], place["length"], place["method"]
    )
    for fields, payload in warc.records(warc.open_decompressed(stream)):
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "fields": fields,
            "payload": payload,
        }


def _capture_corruption_errors(rows: Iterator[dict], path: str) -> Iterator[dict]:
    try:
        yield from ({"path": path, **row} for row in rows)
    except _CORRUPTION_ERRORS as exc:
        yield {"path": path, "error": f"{type(exc).__name__}: {exc}"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))
    return FileSystem.from_uri(path)


def _open_buffered(path: str, base_uri: str) -> BinaryIO:
    """Open a file with buffering to combine reads of adjacent records into one storage request."""
    if not urlsplit(path).scheme:
        base = urlsplit(base_uri)
        path = base._replace(path=posixpath.join(base.path, path)).geturl()
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1 << 18)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, estimated_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        estimated_bytes += 1024 + len(row.get("payload", b""))
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
