import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_entry,
    make_request,
    collect_sorted_rows,
    run_sql,
    vector,
    write_data,
)
from visitlore.operators import ordering, prose
from visitlore.operators.matrices import load_matrix, save_matrix
from visitlore.plans import training, training_sql
from visitlore.sources.stored import StoredTable
from visitlore.sources.tables import read_table


@pytest.fixture
def examples(spark):
    """Return appointments with increasingly sparse ids, 10% of them with an empty passage."""
    return spark.range(2000).selectExpr(
        "id * id AS appointment_id",
        "'cancelled appointments' AS base_query",
        "if(id % 10 = 0, '', 'passage ' || id * id) AS passage",
    )


def test_first_matching_rule_determines_base_query(spark):
    rows = [
        ("Cancelled", "NO SHOW (phoned)", "Alpha\t"),
        ("Checked-In", "Not Completed", ""),
        ("Rescheduled", None, None),
        (None, "", " "),
        ("Checked-In", "Equipment down", None),
        ("CHECKED-IN", None, None),
        ("Checked-Out", "other", None),
        ("Cancellation pending", None, None),
    ]
    schema = (
        "appointment_status string, appointment_status_reason string, study_name string"
    )
    intents = prose.with_intent(spark.createDataFrame(rows, schema))
    assert collect_sorted_rows(intents, "rule_number", "base_query") == [
        (1, "appointments where the patient did not show up in alpha"),
        (2, "appointments that were successfully completed"),
        (3, "appointments cancelled due to equipment failure"),
        (4, "appointments where patient was checked in"),
        (5, "appointments where patient completed their visit"),
        (6, "cancelled appointments"),
        (7, "appointments that are still scheduled"),
        (8, "patient appointments in"),
    ]


def test_each_rewrite_applies_independently_to_whole_query(spark):
    variants = prose.query_variants(F.lit("a that were outpatient that were"))
    assert spark.range(1).select(variants).first()[0] == [
        "a that were outpatient that were",
        "a  outpatient",
        "a that were outsubject that were",
        "A that were outpatient that were",
    ]


def test_query_variants_include_synonyms_and_alternate_spellings(spark):
    variants = prose.query_variants(F.lit("cancelled appointments"))
    assert spark.range(1).select(variants).first()[0] == [
        "cancelled appointments",
        "cancelled visits",
        "cancelled appointment records",
        "canceled appointments",
        "Cancelled appointments",
    ]


def test_sample_distinct_indices_is_uniform(spark):
    sample = F.sort_array(ordering.sample_distinct_indices(6, 3, 0, "test", "id"))
    counts = [n for _, n in spark.range(40_000).groupBy(sample).count().collect()]
    assert counts == pytest.approx([2_000] * 20, rel=0.08)


def test_export_summary_matches_saved_pairs(spark, tiny_dir, tmp_path):
    summary_rows = training.training_pairs_export(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    saved_pairs = StoredTable(spark, str(tmp_path / "training_pairs")).read().collect()
    passages = dict(
        row.values() for row in run_sql(training_sql.PASSAGES_SQL, tiny_dir).to_pylist()
    )
    positive_counts = Counter(
        run_sql(training_sql.POSITIVE_PAIRS_SQL, tiny_dir).column(0).to_pylist()
    )
    negatives_df = training.negative_pairs(spark, tiny_dir).filter("kept")
    negative_ids = dict(collect_sorted_rows(negatives_df, "appointment_id", "drawn_id"))

    assert {row.appointment_id: row.passage for row in summary_rows} == passages
    for row in summary_rows:
        assert row.n_positive == positive_counts[row.appointment_id]
        assert row.negative_id == negative_ids.get(row.appointment_id)
        assert row.negative_passage == passages.get(row.negative_id)
    assert (
        len({pair.pair_id for pair in saved_pairs})
        == len(saved_pairs)
        == positive_counts.total() + len(negative_ids)
    )


def test_each_labelled_pair_is_in_exactly_one_split(spark, sample_dir):
    rows = collect_sorted_rows(
        training.train_val_split(spark, sample_dir), "pair_id", "label", "split"
    )
    labelled_pairs = collect_sorted_rows(
        read_table(spark, sample_dir, "training_pair"), "pair_id", "label"
    )
    assert [row[:2] for row in rows] == labelled_pairs
    assert (
        Counter(split for *_, split in rows)["validation"]
        == len(labelled_pairs) * 15 // 100
    )


def test_finetune_trains_on_row_limited_export(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        training.word_vector_finetune(spark, tiny_dir, output_dir, pairs_dir=output_dir)
    summary_rows = training.training_pairs_export(
        spark, tiny_dir, output_dir, rows=110
    ).collect()
    first, *_, last = sorted(
        training.word_vector_finetune(
            spark, "", output_dir, pairs_dir=output_dir
        ).collect()
    )
    n_pairs = sum(
        row.n_positive + (row.negative_id is not None) for row in summary_rows
    )
    assert (len(summary_rows), first.n_train + first.n_val) == (110, n_pairs)
    assert last.val_loss < 0.9 * first.val_loss


def test_encoder_tuned_on_snapshot_outperforms_frozen_baseline(
    spark, tiny_dir, tmp_path
):
    metrics_df = training.summary_to_tuned_encoder(spark, tiny_dir, str(tmp_path))
    frozen, tuned = sorted(metrics_df.collect())
    assert frozen[1:4] == tuned[1:4]
    assert frozen.n_positive == len(run_sql(training_sql.POSITIVE_PAIRS_SQL, tiny_dir))
    assert frozen.n_val == (frozen.n_positive + frozen.n_negative) * 15 // 100
    assert tuned.val_loss < 0.8 * frozen.val_loss
    assert tuned.pearson > frozen.pearson
    assert load_matrix(spark, str(tmp_path / "adapter")).shape == (384, 384)


def test_saved_adapter_transforms_documents_and_prompts_identically(spark, tmp_path):
    vectors = [vector(3.0, 2.0), vector(), [1.0], None]
    data_dir = write_data(
        tmp_path,
        vector_entry=[
            make_entry(str(n), embedding) for n, embedding in enumerate(vectors)
        ],
        query_request=[
            make_request(n, "", embedding) for n, embedding in enumerate(vectors)
        ],
    )
    weights = np.zeros((384, 384))
    weights[2, 1] = -5
    save_matrix(spark, weights, str(tmp_path / "adapter"))
    expected = [vector(0.0, 0.0, -1.0), vector(), None, None]
    assert collect_sorted_rows(
        training.encoder_apply(spark, data_dir, str(tmp_path / "adapter"))
    ) == [
        (side, str(n), embedding)
        for side in ("document", "prompt")
        for n, embedding in enumerate(expected)
    ]
