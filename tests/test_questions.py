from tests.support import (
    assert_matches_sql,
    make_request,
    collect_sorted_rows,
    run_sql,
    write_data,
)
from visitlore.plans import search, search_sql


def test_conditions_and_counts_match_reference_sql_and_labels(
    spark, large_dir, tmp_path
):
    conditions_df = search.question_conditions(spark, large_dir, str(tmp_path))
    conditions_glob = f"'{tmp_path}/conditions/*/*.parquet'"
    expected_sql = f"WITH asked_status AS (FROM {conditions_glob}) FROM ({search_sql.QUESTION_CONDITIONS_SQL})"
    assert_matches_sql(conditions_df, expected_sql, large_dir)
    accuracy_sql = f"""SELECT count(*) AS n, avg((wanted.appointment_status
            IS NOT DISTINCT FROM found.appointment_status)::INT) AS share
        FROM {conditions_glob} AS found JOIN query_request USING (prompt_id)
        WHERE coalesce(wanted.patient_id, wanted.study_id, len(wanted.appointment_status))
            IS NOT NULL"""
    [accuracy] = run_sql(accuracy_sql, large_dir).to_pylist()
    assert accuracy["n"] >= 500 and accuracy["share"] >= 0.95


def test_learns_arbitrary_status_phrases_without_label_leakage(
    spark, tmp_path, no_broadcasts
):
    # The phrases, statuses and single incorrect label are synthetic test data.
    status_by_phrase = {
        "zapped": "Gone",
        "not yet": "Soon",
        "not": None,
        "yet": None,
        "": None,
    }
    examples = [
        (f"list {phrase} visits {n}", status_by_phrase[phrase])
        for phrase in status_by_phrase
        for n in range(12)
    ]
    examples += [("the quirky ones", "Odd"), ("list zapped visits", "Soon")]
    labelled_requests = [
        make_request(
            n, prompt, None, wanted={"patient_id": 1, "appointment_status": status}
        )
        for n, (prompt, status) in enumerate(examples)
    ]
    data_dir = write_data(tmp_path / "old", query_request=labelled_requests)
    output_dir = str(tmp_path / "out")
    predictions = collect_sorted_rows(
        search.question_conditions(spark, data_dir, output_dir)
    )
    assert [row[3] for row in predictions] == [
        *(status for _, status in examples[:-2]),
        None,
        "Gone",
    ]

    new_data_dir = write_data(
        tmp_path / "new",
        query_request=[
            make_request(1, "Anything ZAPPED?", None),
            make_request(2, "Anything?", None),
        ],
        lookup_name=[{"kind": "appointment_status", "id": 4, "name": "Gone"}],
        booked_visit=[{"id": n, "appointment_status": n % 5} for n in range(10)],
    )
    new_predictions_df = search.question_conditions(
        spark, new_data_dir, wording_dir=output_dir
    )
    assert collect_sorted_rows(new_predictions_df) == [
        (1, [], [], "Gone", 2),
        (2, [], [], None, 10),
    ]
