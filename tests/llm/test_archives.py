import base64
import gzip
import hashlib
import io
import json
import os
import zipfile

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_table_dir,
    generate_prose,
    table,
    with_conflicting_columns,
)
from visitlore.llm import archives, jobs, warc, zip_directory

PAGES_SCHEMA = "page_id long, url string, html string"


def read_package_records(packages):
    return archives.read_records(archives.read_index(packages))


def record(name):
    return warc.build_http_record(
        {"WARC-Type": "response", "WARC-Target-URI": name}, 1, name.encode()
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, sample_dir, tmp_path, no_broadcasts
):
    # The synthetic HTML and URLs imitate WARC headers to try to break record parsing.
    htmls = [row["html"] for row in table(sample_dir, "pages")]
    htmls += [
        *EDGE_CASE_TEXTS,
        *["hot"] * 150,
        htmls[0],
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_prose(0, 300_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nContent-Length: 0",
        "http://é.example/ {",
    ]
    pages = spark.createDataFrame(
        [(i, urls[i % 4], html) for i, html in enumerate(htmls)], PAGES_SCHEMA
    )
    pages = with_conflicting_columns(pages, "id", "payload", "original")
    rows = sorted(
        jobs.archive_round_trip(
            spark, write_table_dir(pages, tmp_path, "pages")
        ).collect()
    )

    payloads = [(html or "").encode() for html in htmls]
    last_page_ids = {payload: i for i, payload in enumerate(payloads)}
    for row, (i, payload) in zip(rows, enumerate(payloads), strict=True):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if last_page_ids[payload] == i
            else ("revisit", last_page_ids[payload])
        )
        assert row == (i, len(payload), digest, *type_and_ref)


def test_packages_roll_over_and_support_single_record_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "_MEMBER_BYTES", 2_000)
    monkeypatch.setattr(archives, "_MEMBERS_PER_PACKAGE", 2)
    rows = [(i, f"http://a.example/{i}", generate_prose(i, 50)) for i in range(30)]
    rows += [rows[0], (None, "x", rows[1][2]), (40, "x", "tiny"), (41, "x", "tiny")]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1)
    packages = archives.write_packages(
        pages, f"file:{tmp_path}/with space", min_revisit_bytes=5
    )
    assert packages.count() > 2
    for path in (tmp_path / "with space").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert (
                package.testzip() is None and "datapackage.json" in package.namelist()
            )
    type_counts = dict(
        read_package_records(packages).groupBy("record_type").count().collect()
    )
    assert type_counts == {"response": 33, "revisit": 1}
    filtered_index = archives.read_index(packages).filter("url = 'http://a.example/17'")
    (fetched,) = archives.read_records(filtered_index).collect()
    assert fetched.payload.decode() == rows[17][2]


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {"small": b"x", "dir/é.warc": bytes(range(256)) * 500, "empty": b""}
    contents["z"] = b"z" * 99_999
    with zipfile.ZipFile(file := io.BytesIO(), "w") as package:
        package.comment = b"a made-up comment with PK\x05\x06 and enough bytes after it"
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "z" else None
            )
    assert (b"PK\x06\x06" in file.getvalue()) == zip64
    assert contents == {
        name: zip_directory.open_range(file, offset, length, method).read()
        for name, method, offset, length in zip_directory.members(file)
    }


def test_recovers_readable_records_from_third_party_and_corrupt_packages(
    spark, tmp_path
):
    # The second record and the second package are corrupted on purpose.
    parts = [record("a"), record("b")[:40], record("c")]
    lines = []
    offset = 0
    for part in parts:
        location = {
            "filename": "indexed.warc.gz",
            "offset": str(offset),
            "length": str(len(part)),
        }
        lines.append(f"key 2020 {json.dumps(location)}\n")
        offset += len(part)
    with zipfile.ZipFile(tmp_path / "good.wacz", "w") as package:
        package.writestr("archive/indexed.warc.gz", b"".join(parts))
        package.writestr("indexes/index.cdx.gz", gzip.compress("".join(lines).encode()))
        package.writestr("archive/unindexed.warc.gz", record("d") + record("e"))
        package.writestr(
            "archive/plain.warc", gzip.decompress(record("f")), zipfile.ZIP_DEFLATED
        )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "good.wacz").read_bytes()[:-10])

    paths = [
        None,
        *(str(tmp_path / name) for name in ("good.wacz", "good.wacz", "cut.wacz")),
    ]
    rows = read_package_records(
        spark.createDataFrame([(path,) for path in paths], "path string")
    ).collect()
    assert sorted(row.payload.decode() for row in rows if not row.error) == list(
        "acdef"
    )
    assert sorted(row.path for row in rows if row.error) == sorted(paths[2:])


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_table_dir(
        spark.createDataFrame([], PAGES_SCHEMA), tmp_path, "pages"
    )
    assert jobs.archive_round_trip(spark, data_dir).isEmpty()


def test_paths_without_scheme_follow_spark_path_resolution(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "one")], PAGES_SCHEMA)
    [(path,)] = archives.write_packages(
        pages, os.path.relpath(tmp_path / "new")
    ).collect()
    assert path.startswith(f"file:{tmp_path}/new/")
    path_rows = [(os.path.relpath(path.removeprefix("file:")),), (None,)]
    [actual] = read_package_records(
        spark.createDataFrame(path_rows, "path string")
    ).collect()
    assert (actual.path, actual.payload) == (*path_rows[0], b"one")
