import random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, message, collect_sorted_rows
from visitlore.operators import changes, entries
from visitlore.sources.tables import read_table

# Synthetic CDC messages, including malformed ones.
MESSAGES = [
    message(
        1, {"payload": {"after": {"appointment_id": 1, "comment": "a"}}, "op": "outer"}
    ),
    message(2, {"after": {"appointment_id": [1], "comment": " b "}}),
    message(2, {"after": {"appointment_id": [1], "comment": " b "}}),
    message(
        3, {"payload": {}, "op": "c", "after": {"appointment_id": 0, "patient_id": 0}}
    ),
    message(4, {"after": {"appointment_id": [3, 4], "scheduled_start_time": "soon"}}),
    message(5, {"after": {"comment": "x"}}),
    message(6, {"after": {"appointment_status_reason": "Weather", "unknown": 1}}),
    message(7, {"after": {}}),
    message(8, {"op": "d", "before": {"appointment_id": "1"}, "after": None}),
    message(9, '{"after":{"appointment_id":9}'),
    message(10, None),
    message(11, {"after": {"appointment_id": 11}}, table="Appointment_Summary"),
]


@pytest.fixture
def messages(spark):
    return create_df(spark, "change_message", MESSAGES)


def test_nonempty_payload_takes_precedence_over_top_level_fields(messages):
    parsed_df = changes.parse_envelopes(messages).filter("seq IN (1, 3, 7, 9)")
    assert collect_sorted_rows(parsed_df, "seq", "shape", "op", "has_after") == [
        (1, "wrapped", None, True),
        (3, "bare", "c", True),
        (7, "bare", None, False),
        (9, "unreadable", None, False),
    ]


def test_capture_filter_drops_deletes_ddl_and_other_sources(spark):
    source = {"db": "scheduler", "table": "appointment_summary"}
    events = [
        {"source": source},
        {"source": source, "op": "u", "ts_ms": 5},
        {"source": source, "op": "d"},
        {"source": source, "ddl": None},
        {"source": source | {"db": "Scheduler"}},
        {"op": "c"},
    ]
    messages_df = create_df(
        spark, "change_message", [message(*args, "any") for args in enumerate(events)]
    )
    assert collect_sorted_rows(
        changes.apply_capture_filter(messages_df), "seq", "op", "ts_ms"
    ) == [
        (0, None, None),
        (1, "u", 5),
    ]
    assert changes.apply_capture_filter(messages_df, skipped_ops=()).count() == 3


def test_enrolments_are_a_multiset_with_nonnegative_counts(spark):
    enrolment = {"study": 1, "subject": 1}
    null_enrolment = {"study": None}
    events = [
        {"after": enrolment},
        {"before": null_enrolment},
        {"before": {"study": 2}, "after": {}},
    ]
    change_messages = [
        message(seq, event, "study_subject") for seq, event in enumerate(events)
    ]
    current_df = changes.current_enrolments(
        create_df(spark, "study_subject", [enrolment, null_enrolment, null_enrolment]),
        changes.enrolment_changes(
            create_df(spark, "change_message", change_messages * 2)
        ),
    )
    assert collect_sorted_rows(current_df) == [(None, None, 1), (1, 1, 2)]


@pytest.mark.parametrize(
    ("table", "edited"), [("subject", "gender"), ("booked_visit", "comment")]
)
def test_applying_published_diff_reproduces_new_snapshot(
    spark, tiny_dir, table, edited
):
    source_df = read_table(spark, tiny_dir, table)
    old_df = source_df.filter("id % 5 != 0")
    new_df = source_df.filter("id % 5 != 1").withColumn(
        edited, F.expr(f"if(id % 5 = 2, 'new', {edited})")
    )
    published_df = changes.with_message(
        changes.difference(old_df, new_df, ["id"]), table
    )
    assert published_df.count() == source_df.filter("id % 5 < 3").count()
    decoded_changes = changes.latest_row_changes(
        published_df.selectExpr("1L AS seq", "topic", "value"), [table]
    )
    assert collect_sorted_rows(
        changes.apply_row_changes({table: old_df}, decoded_changes)[table]
    ) == collect_sorted_rows(new_df)
