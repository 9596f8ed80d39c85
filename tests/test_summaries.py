import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, write_data
from visitlore.operators import constraints, summaries
from visitlore.sources.tables import read_scheduling


def at(hour, minute=0):
    return datetime.datetime(2024, 3, 10, hour, minute)


def make_appointment(start, end, **fields):
    return {"scheduled_start_time": start, "scheduled_end_time": end, **fields}


@pytest.fixture(scope="module")
def clinic_dir(tmp_path_factory):
    """Write clinic tables with synthetic patients and return the data directory."""
    return write_data(
        tmp_path_factory.mktemp("clinic"),
        subject=[
            {"id": 1, "first_name": "Ann", "last_name": "Lee"},
            {"id": 2, "first_name": "Bo"},
            {"id": 3, "first_name": "Cy", "last_name": "Day", "gender": "🙂" * 33},
        ],
        subject_mrn=[
            {"id": 10, "subject": 1, "mrn": "M10"},
            {"id": 11, "subject": 1, "mrn": "m10"},
            {"id": 20, "subject": 2, "mrn": "M20"},
            {"id": 90, "subject": 9, "mrn": "M90"},
        ],
        study=[{"id": 100, "name": "Alpha"}, {"id": 200, "name": "Beta"}, {"id": 300}],
        study_subject=[
            {"study": study, "subject": subject}
            for study, subject in [(100, 1), (100, 1), (100, 9), (300, 3)]
        ],
        lookup_name=[
            {"kind": "visit_template", "id": 7, "name": "Screening"},
            {"kind": "visit_template", "id": 8, "name": "Unused"},
            {"kind": "resource", "id": 7, "name": "Room"},
            {"kind": "resource", "id": 8},
        ],
        booked_visit=[
            make_appointment(
                at(2, 30), at(12), id=0, subject_mrn=10, study=100, visit_template=7
            ),
            make_appointment(
                at(10), at(10, 30), id=2, subject_mrn=11, study=100, visit_template=7
            ),
            make_appointment(
                at(13), at(14), id=3, subject_mrn=20, study=200, visit_template=7
            ),
            make_appointment(
                at(15), at(16), id=4, study=200, visit_template=7, comment="é" * 32_768
            ),
            make_appointment(
                None, None, id=5, subject_mrn=90, study=999, visit_template=7
            ),
        ],
        booked_resource=[
            make_appointment(at(9), at(10), id=1, resource=7, duration=30),
            make_appointment(at(11), at(11, 30), id=2, resource=7),
            make_appointment(at(1), at(23), id=3, duration=5),
        ],
    )


@pytest.fixture(scope="module")
def clinic(spark, clinic_dir):
    return read_scheduling(spark, clinic_dir)


def test_appointment_summary_keeps_rows_with_null_or_orphaned_foreign_keys(clinic):
    columns = (
        "appointment_id",
        "patient_id",
        "patient_name",
        "patient_mrn",
        "study_name",
    )
    assert collect_sorted_rows(summaries.appointment_summary(clinic), *columns) == [
        (0, 1, "Ann Lee", "M10", "Alpha"),
        (2, 1, "Ann Lee", "m10", "Alpha"),
        (3, 2, None, "M20", "Beta"),
        (4, None, None, None, "Beta"),
        (5, None, None, "M90", None),
    ]


def test_patient_summary_has_one_row_per_mrn(clinic):
    columns = "subject_id", "mrn", "total_booked_visits", "first_visit", "last_visit"
    assert collect_sorted_rows(summaries.patient_summary(clinic), *columns) == [
        (1, "M10", 1, at(2, 30), at(12)),
        (1, "m10", 1, at(10), at(10, 30)),
        (2, "M20", 1, at(13), at(14)),
        (3, None, 0, None, None),
    ]


def test_study_summary_reports_distinct_and_per_enrolment_visit_counts(clinic):
    columns = (
        "study_id",
        "total_subjects",
        "total_booked_visits",
        "distinct_booked_visits",
    )
    expected = [(100, 1, 6, 2), (200, 0, 2, 2), (300, 1, 0, 0)]
    assert collect_sorted_rows(summaries.study_summary(clinic), *columns) == expected


def test_visit_summary_groups_by_study_and_keeps_unbooked_templates(clinic):
    expected = [(7, 100, 2, 1), (7, 200, 2, 1), (7, 999, 1, 1), (8, None, 0, 0)]
    columns = "visit_id", "study_id", "total_bookings", "unique_subjects"
    assert collect_sorted_rows(summaries.visit_summary(clinic), *columns) == expected
    assert collect_sorted_rows(summaries.approx_visit_summary(clinic)) == expected


def test_resource_summary_sums_stored_durations(clinic):
    assert collect_sorted_rows(summaries.resource_summary(clinic)) == [
        (7, "Room", 2, 30, at(9), at(11, 30)),
        (8, None, 0, None, None, None),
    ]


def test_int32_overflow_is_reported_as_violation(clinic):
    minutes = F.expr("if(resource_id = 7, 2147483648, -2147483648)")
    summary_df = summaries.resource_summary(clinic).withColumn(
        "total_duration_minutes", minutes
    )
    violations_df = constraints.violations(summary_df, summaries.RESOURCE).filter(
        "rule = 'int_range'"
    )
    assert collect_sorted_rows(violations_df) == [
        ("resource_summary", "total_duration_minutes", "int_range", 1)
    ]


def test_approx_patient_count_is_within_tolerance_for_large_group(spark, clinic):
    ids = spark.range(200_000)
    large_tables = {
        "booked_visit": ids.selectExpr(
            "id", "7L visit_template", "1L study", "id subject_mrn"
        ),
        "subject_mrn": ids.selectExpr("id", "id DIV 2 AS subject"),
    }
    estimate = (
        summaries.approx_visit_summary(clinic | large_tables)
        .filter("visit_id = 7")
        .first()
    )
    assert estimate.approx_subjects == pytest.approx(100_000, rel=0.05)
