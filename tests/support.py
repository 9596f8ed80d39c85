"""Test helpers for comparing results with DuckDB and building small synthetic inputs."""

from __future__ import annotations

import base64
import contextlib
import datetime
import hashlib
import io
import json
import os
import tracemalloc
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from visitlore.schemas import EMBEDDING_DIM, FILE_SCHEMAS, ddl, topic_of

LOGGED_AT = datetime.datetime(2025, 6, 1, 12)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that columns, types and rows match DuckDB's (any row order, floats to six decimals)."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if _is_sortable(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_column_equal(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _is_sortable(data_type: pa.DataType) -> bool:
    return not (pa.types.is_nested(data_type) or pa.types.is_floating(data_type))


def _assert_column_equal(actual: pa.Array, expected: pa.Array, name: str) -> None:
    if pa.types.is_list(actual.type):
        _assert_column_equal(actual.value_lengths(), expected.value_lengths(), name)
        return _assert_column_equal(actual.flatten(), expected.flatten(), name)
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert actual.is_null() == expected.is_null(), name
        arrays = actual.to_numpy(False), expected.to_numpy(False)
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1.1e-6, err_msg=name)
    elif actual != expected:
        pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
        assert not [(name, left, right) for left, right in pairs if left != right][:3]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted in ascending order, nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows a Parquet scan outputs after pushdown, before Spark applies the filter."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@contextlib.contextmanager
def bytes_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Measure the file bytes read by a local session's tasks inside the block.

    Yields a callable that returns the total once the block has exited.
    """

    def get_total_bytes_read() -> int:
        file_system_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        return sum(
            stats.getBytesRead() for stats in file_system_class.getAllStatistics()
        )

    # Hadoop does not count vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    start = get_total_bytes_read()
    try:
        yield lambda: end - start
    finally:
        end = get_total_bytes_read()
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated by Python and NumPy in this process while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(ddl(FILE_SCHEMAS[name])))
    )


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), ddl(FILE_SCHEMAS[name])
    )


def write_data(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name in FILE_SCHEMAS:
        append_table_file(folder, name, create_arrow_table(name, tables.get(name, [])))
    return str(folder)


def append_table_file(folder: Path, name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, temp_file := table_dir / "_unfinished")
    os.utime(temp_file, (LOGGED_AT.timestamp() + file_index,) * 2)
    temp_file.rename(table_dir / f"{file_index:04d}.parquet")


def message(
    seq: int, value: dict | str | None, table: str = "appointment_summary"
) -> dict:
    text = json.dumps(value) if isinstance(value, dict) else value
    return {"seq": seq, "topic": topic_of(table), "logged_at": LOGGED_AT, "value": text}


def make_request(
    prompt_id: int, prompt: str, embedding: list | None, **overrides
) -> dict:
    content = {"body": json.dumps({"prompt": prompt}), "embedding": embedding}
    return {"prompt_id": prompt_id, "received_at": LOGGED_AT} | content | overrides


def make_entry(record_id: str, embedding: list | None, **metadata) -> dict:
    return {
        "record_id": record_id,
        "document": f"about {record_id}",
        "embedding": embedding,
        "metadata": metadata or None,
    }


def vector(*leading: float | None) -> list:
    return [*leading, *[0.0] * (EMBEDDING_DIM - len(leading))]


def token(seed: str) -> str:
    """Return a fake encrypted identifier derived from `seed`."""
    return base64.b64encode(hashlib.md5(seed.encode()).digest()).decode()
