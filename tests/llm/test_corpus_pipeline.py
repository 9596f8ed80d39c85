import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_table_dir,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_removes_its_injected_bad_data(spark, tiny_dir, tmp_path):
    source_rows = table(tiny_dir, "documents")
    high_quality_ids = {
        label["doc_id"] for label in table(tiny_dir, "labels") if label["quality"]
    }
    clean_rows = [
        row
        for row in source_rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2_000
    ]
    text = clean_rows[0]["text"]
    language = clean_rows[0]["lang"]
    reversed_text = " ".join(reversed(text.split()))
    # Synthetic documents: gibberish, low-quality text, a near-duplicate, and a repeated passage.
    injected = {
        1_000: "xqzj wvkx " * 80,
        1_001: reversed_text.replace(" ", "### "),
        1_002: text.replace(" ", "  "),
        1_003: f"{reversed_text}\n{text[:900]}",
    }
    rows = [tuple(row.values()) for row in source_rows]
    rows += [
        (doc_id, doc_text, language, None, None)
        for doc_id, doc_text in injected.items()
    ]
    rows += [
        rows[-1],
        *((None, edge_case, None, None, None) for edge_case in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "kept", "repeats"
    )

    stage_outputs = []
    for name, stage_fn in corpus_pipeline.STAGES:
        stage_fn(spark, docs, tiny_dir).write.parquet(str(tmp_path / name))
        columns, docs = docs.columns, spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns or name == "best_fit_packing"
        stage_outputs.append({row.doc_id: row for row in docs.collect()})

    assert [min(injected.keys() & ids) for ids in stage_outputs] == [
        1_001,
        1_002,
        1_003,
        1_003,
        1_003,
    ]
    assert {row["doc_id"] for row in clean_rows} <= stage_outputs[1].keys()
    assert stage_outputs[3][1_003].text.strip() == reversed_text
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3].values())
    assert stage_outputs[4].keys() == stage_outputs[3].keys()


def test_all_stages_process_long_text_without_truncation(spark, sample_dir, tmp_path):
    source_rows = table(sample_dir, "documents")
    high_quality_ids = {
        label["doc_id"] for label in table(sample_dir, "labels") if label["quality"]
    }
    clean_rows = [
        row
        for row in source_rows
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    # Synthetic document: many texts in reverse word order, ending with a repeated passage.
    unique_text = "\n".join(
        " ".join(reversed(row["text"].split())) + "." for row in clean_rows
    )
    repeated_text = max(
        source_rows[:100], key=lambda row: (row in clean_rows, row["n_chars"])
    )["text"][:900]
    rows = [tuple(row.values()) for row in source_rows[:100]] + [
        (9_000, unique_text + repeated_text, "en", None, None)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    deduped_text = docs.filter("doc_id = 9000").first().text
    assert len(deduped_text) > 300_000 and deduped_text.endswith(unique_text[-50:])
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).filter(
        "doc_id = 9000"
    )
    assert pieces.count() > len(deduped_text) / 1024 / 5


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, rows):
    data_dir = write_table_dir(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), tmp_path)
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
