import datetime
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    append_table_file,
    create_df,
    message,
    collect_sorted_rows,
)
from visitlore.operators import entries
from visitlore.sources import streams, workspace
from visitlore.sources.collection import VectorCollection
from visitlore.sources.stored import KeyedTable, StoredTable, save
from visitlore.sources.tables import SchemaMismatchError, validate_schema
from visitlore.streaming.runner import process_available


def test_failed_overwrite_leaves_previous_version_readable(spark, tmp_path):
    path = str(tmp_path)
    save(spark.range(3), path)
    with pytest.raises(Exception, match="out of order"):
        save(
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "out of order").isNull()
            ),
            path,
        )
    assert collect_sorted_rows(StoredTable(spark, path).read()) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(save(spark.range(1), path)) == [(0,)]
    assert len(StoredTable(spark, path).superseded()) == 2


def test_append_is_idempotent_per_tag_across_restarts_and_compaction(spark, tmp_path):
    for batch_id in [0, 0, 1, 2, 3, 3, 4, 4]:
        table = StoredTable(spark, str(tmp_path), max_parts=2)
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]
    assert collect_sorted_rows(table.written_by("batch-4")) == [(4,)]


def test_compaction_deletes_only_files_written_by_same_instance(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).append(spark.range(1), "earlier-run")
    (tmp_path / "notes.txt").write_text("kept")
    existing_paths = set(tmp_path.iterdir())
    table = StoredTable(spark, str(tmp_path), max_parts=2)
    for batch_id in range(5):
        table.append(spark.range(1, numPartitions=1), f"batch-{batch_id}")
    assert table.read().count() == 6
    assert existing_paths < set(tmp_path.iterdir())
    assert not list(tmp_path.glob("*batch-0"))


def test_keeps_highest_seq_per_key_regardless_of_write_order(spark, tmp_path):
    rng = random.Random(1)
    seqs = rng.sample(range(1000), 1000)
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected = {}
    for batch_id in range(7):
        keys = rng.sample([None, *range(9)], 5)
        changes = [(key, seqs.pop(), rng.random() < 0.4) for key in keys]
        changes_df = spark.createDataFrame(
            changes, "key int, seq long, deleted boolean"
        )
        table.append(changes_df, str(batch_id))
        for key, *change in changes:
            expected[key] = max(change, expected.get(key, change))
        active_rows = {
            (key, seq) for key, (seq, deleted) in expected.items() if not deleted
        }
        assert sorted(collect_sorted_rows(table.current()), key=str) == sorted(
            active_rows, key=str
        )
    table.compact()
    assert set(collect_sorted_rows(table.current())) == active_rows
    assert table.history().count() == len(expected)


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), "id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_reopening_collection_requires_matching_settings(spark, tmp_path):
    assert VectorCollection(spark, str(tmp_path), width=8).current().isEmpty()
    VectorCollection(spark, str(tmp_path), width=8)
    with pytest.raises(ValueError, match="was created with"):
        VectorCollection(spark, str(tmp_path), width=8, metric="l2")


def test_cleanup_deletes_only_results_materialized_inside_context(spark):
    retained_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.short_lived_results(spark):
        (temp_file,) = workspace.materialize(
            spark.range(2).coalesce(1), "passing"
        ).inputFiles()
        assert Path(urlparse(temp_file).path).exists()
    assert not Path(urlparse(temp_file).path).exists()
    assert retained_df.count() == 3


def test_temporary_results_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError), workspace.short_lived_results(spark):
        (temp_file,) = workspace.materialize(
            spark.range(2).coalesce(1), "passing"
        ).inputFiles()
        raise OSError("storage went away")
    assert not Path(urlparse(temp_file).path).exists()


@pytest.mark.parametrize(("n_files", "n_batches"), [(1, 1), (6, 3)])
def test_replay_assigns_whole_files_to_micro_batches(
    spark, tmp_path, n_files, n_batches
):
    for seqs in np.array_split(range(300), n_files):
        table = create_arrow_table("change_message", [message(seq, "") for seq in seqs])
        append_table_file(tmp_path, "change_message", table)
    batch_sizes = []
    stream_df = streams.replay_stream(spark, str(tmp_path), "change_message", batches=3)
    process_available(
        stream_df,
        lambda batch, _: batch_sizes.append(batch.count()),
        str(tmp_path / "progress"),
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (n_batches, 300)


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    append_table_file(tmp_path, "subject_mrn", pa.table({"id": ["1"], "subject": [1]}))
    with pytest.raises(
        SchemaMismatchError, match="id is string, not bigint; mrn is missing"
    ):
        validate_schema(spark, str(tmp_path), "subject_mrn")


def test_kafka_record_order_is_preserved_within_partition(spark):
    records = spark.sql(
        """SELECT 't' AS topic, partition, offset, CAST(text AS binary) AS value,
                  timestamp'2025-06-01 12:00:00Z' AS timestamp
           FROM VALUES (1, 8L, 'é'), (0, 8L, NULL), (0, 9L, '{}') AS t(partition, offset, text)"""
    )
    messages = streams.kafka_to_change_messages(records)
    assert messages.dtypes == create_df(spark, "change_message", []).dtypes
    assert [row[1:] for row in collect_sorted_rows(messages)] == [
        ("t", datetime.datetime(2025, 6, 1, 12), value) for value in (None, "é", "{}")
    ]


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.make_unique_path(configured_session, "x").startswith(
        "hdfs:///shared/visitlore/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session({}))
