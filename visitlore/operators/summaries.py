"""The five summary tables of the scheduling database.

Bookings are always aggregated before being joined to their parent table. A skewed key, such as a
study or placeholder patient with a third of all visits, is thereby reduced to one row per task
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.operators.balance import (
    fits_broadcast,
    join_with_skew_handling,
    linked,
    measured,
)
from visitlore.sources.tables import Tables
from visitlore.sources.workspace import materialize

# Lookup tables that stay small regardless of database size.
_CODE_LISTS = ("visit_type", "appointment_status", "appointment_status_reason")

# Visit foreign keys that a summary resolves to names, mapped to their output columns.
NAMED_LINKS = {
    "visit_template": "visit_template",
    "study": "study_name",
    **{fk: fk for fk in _CODE_LISTS},
}
# Maps each appointment lookup table to the table whose foreign key references it.
_LINKED_FROM = {
    **dict.fromkeys(["subject_mrn", *NAMED_LINKS], "booked_visit"),
    "subject": "subject_mrn",
}


def with_lookups(visits: DataFrame, tables: Tables) -> DataFrame:
    """Enrich visits from the lookup tables provided. Dangling foreign keys yield nulls."""
    foreign_keys = [fk for fk in NAMED_LINKS if fk in tables]
    lookups = {
        fk: tables[fk].selectExpr(f"id AS {fk}", f"name AS _{fk}")
        for fk in foreign_keys
    }
    # Joined columns are carried through every later shuffle, so join patients, the widest lookup,
    # after the other growing tables. The code lists need no shuffle and are joined last.
    if "subject" in tables:
        lookups["subject_mrn"] = _mrns_with_patient(tables)
    code_lookups = {
        fk: measured(lookups.pop(fk)) for fk in foreign_keys if fk in _CODE_LISTS
    }
    joined = join_with_skew_handling(visits, "id", lookups | code_lookups).drop(
        *foreign_keys
    )
    return joined.withColumnsRenamed({f"_{fk}": NAMED_LINKS[fk] for fk in foreign_keys})


def appointment_summary(tables: Tables) -> DataFrame:
    """Return one row per visit, enriched with its patient, record number, study and codes."""
    return with_lookups(tables["booked_visit"], tables).selectExpr(
        "id AS appointment_id", *list(APPOINTMENT.columns)[1:]
    )


def tables_for_visits(tables: Tables, visits: DataFrame) -> Tables:
    """Return the appointment summary's source tables for a small set of visits.

    A table too large to broadcast is filtered to the rows that the visits reference. This costs a
    scan, whereas joining the visits to it would shuffle the entire table.
    """
    if all(fits_broadcast(tables[fk]) for fk in _LINKED_FROM):
        return {**tables, "booked_visit": visits}
    tables = {**tables, "booked_visit": materialize(visits, "visits")}
    for fk, source in _LINKED_FROM.items():
        if not fits_broadcast(tables[fk]):
            ids = tables[source].select(fk).distinct()
            tables[fk] = materialize(linked(tables[fk], "id", ids), fk)
    return tables


def patient_summary(tables: Tables) -> DataFrame:
    """Return demographics, visit count and time span per patient and medical record number."""
    mrns = tables["subject_mrn"].withColumnRenamed("id", "subject_mrn")
    per_mrn = (
        mrns.join(VISITS_BY_NUMBER.of(tables), "subject_mrn", "left")
        .groupBy("subject", "mrn")
        .agg(*_booking_rollup_exprs())
    )
    return _left_join_parent(tables, "subject", per_mrn, mrns).selectExpr(
        "subject AS subject_id",
        "mrn",
        "first_name",
        "last_name",
        "birthdate",
        "gender",
        "coalesce(bookings, 0) AS total_booked_visits",
        "first_start AS first_visit",
        "last_end AS last_visit",
    )


def study_summary(tables: Tables) -> DataFrame:
    """Return enrolled patients, visit counts and time span per study.

    ``distinct_booked_visits`` is the true count. ``total_booked_visits`` is the figure that
    existing reports show, which counts each visit once per enrolment row.
    """
    return (
        tables["study"]
        .withColumnRenamed("id", "study")
        .join(ENROLMENTS_BY_STUDY.of(tables), "study", "left")
        .join(VISITS_BY_STUDY.of(tables), "study", "left")
        .selectExpr(
            "study AS study_id",
            "local_id",
            "irb",
            "name",
            "status",
            "coalesce(subjects, 0) AS total_subjects",
            "coalesce(bookings, 0) * coalesce(enrolments, 1) AS total_booked_visits",
            "coalesce(bookings, 0) AS distinct_booked_visits",
            "first_start AS first_visit",
            "last_end AS last_visit",
        )
    )


def visit_summary(tables: Tables) -> DataFrame:
    """Return bookings, distinct patients and time span per visit template and study."""
    studies = tables["study"].selectExpr("id AS study", "name AS study_name")
    group_cols = VISITS_BY_TEMPLATE.group
    if VISITS_BY_TEMPLATE.name in tables:
        bookings = tables[VISITS_BY_TEMPLATE.name]
        partials = bookings.unionByName(
            tables[PATIENTS_BY_TEMPLATE.name], allowMissingColumns=True
        )
        aggregates = _merge_partial_aggregates(partials, group_cols)
    else:
        bookings = tables["booked_visit"]
        aggregates = _aggregate_visits_and_patients(tables, *group_cols)
    per_study = aggregates.join(studies, "study", "left")
    return _left_join_parent(tables, "visit_template", per_study, bookings).selectExpr(
        "visit_template AS visit_id",
        "name AS visit_name",
        "study AS study_id",
        "study_name",
        "coalesce(bookings, 0) AS total_bookings",
        "coalesce(subjects, 0) AS unique_subjects",
        "first_start AS first_scheduled",
        "last_end AS last_scheduled",
    )


def approx_visit_summary(tables: Tables, sketch_bits: int = 13) -> DataFrame:
    """Return bookings and approximate distinct patients per visit template and study.

    The HyperLogLog sketch avoids shuffling all distinct patients. It starts as a short list, so
    small groups are cheap and nearly exact; with 13 bits, large groups are within about 1%.
    """
    sketch = F.hll_sketch_agg("subject", sketch_bits)
    per_study = (
        _visits_with_subject(tables)
        .groupBy("visit_template", "study")
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_estimate(sketch).alias("subjects"),
        )
    )
    return _left_join_parent(
        tables, "visit_template", per_study, tables["booked_visit"]
    ).selectExpr(
        "visit_template AS visit_id",
        "study AS study_id",
        "coalesce(bookings, 0) AS total_bookings",
        "coalesce(subjects, 0) AS approx_subjects",
    )


def resource_summary(tables: Tables) -> DataFrame:
    """Return bookings, booked minutes and time span per room, staff slot or device."""
    return (
        tables["resource"]
        .join(BOOKINGS_BY_RESOURCE.of(tables), F.expr("id = resource"), "left")
        .selectExpr(
            "id AS resource_id",
            "name AS resource_name",
            "coalesce(bookings, 0) AS total_bookings",
            "minutes AS total_duration_minutes",
            "first_start AS first_booking",
            "last_end AS last_booking",
        )
    )


def _aggregate_visits(tables: Tables, *by: Column | str) -> DataFrame:
    return _aggregate_bookings(tables["booked_visit"], *by)


def _aggregate_visits_and_patients(tables: Tables, *by: Column | str) -> DataFrame:
    per_patient = _aggregate_bookings(
        _visits_with_subject(tables), "visit_template", "study", "subject"
    )
    return per_patient.groupBy(*by).agg(
        *_booking_rollup_exprs(), F.count("subject").alias("subjects")
    )


def _count_distinct_patients(tables: Tables, *by: Column | str) -> DataFrame:
    patient_visits = _visits_with_subject(tables).filter("subject IS NOT NULL")
    return patient_visits.groupBy(*by).agg(
        F.count_distinct("subject").alias("subjects")
    )


def _aggregate_resource_bookings(tables: Tables, *by: Column | str) -> DataFrame:
    return _aggregate_bookings(
        tables["booked_resource"], *by, minutes=F.sum("duration")
    )


def _aggregate_enrolments(tables: Tables, *by: Column | str) -> DataFrame:
    """Count patients and enrolments, weighting enrolments by the ``copies`` column if present."""
    enrolments = tables["study_subject"]
    enrolment_count = (
        F.sum("copies") if "copies" in enrolments.columns else F.count("*")
    )
    return (
        enrolments.groupBy("study", "subject")
        .agg(enrolment_count.alias("copies"))
        .join(tables["subject"].select("id"), F.expr("subject = id"), "left")
        .groupBy(*by)
        .agg(F.count("id").alias("subjects"), F.sum("copies").alias("enrolments"))
    )


def _aggregate_bookings(
    bookings: DataFrame, *by: Column | str, **extra_measures: Column
) -> DataFrame:
    return bookings.groupBy(*by).agg(
        F.expr("count(*) AS bookings"),
        F.expr("min(scheduled_start_time) AS first_start"),
        F.expr("max(scheduled_end_time) AS last_end"),
        *(measure.alias(name) for name, measure in extra_measures.items()),
    )


def _booking_rollup_exprs() -> list[Column]:
    """Return expressions that roll up ``_aggregate_bookings`` output to a coarser grain."""
    return [
        F.expr("sum(bookings) AS bookings"),
        F.expr("min(first_start) AS first_start"),
        F.expr("max(last_end) AS last_end"),
    ]


def _merge_partial_aggregates(
    partials: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the stored partial results of a ``PartialAggregate`` into one row per group."""
    agg_overrides = {"first_start": F.min, "last_end": F.max}
    measure_cols = partials.drop("bucket", "seq", *group_cols).columns
    return partials.groupBy(*group_cols).agg(
        *(agg_overrides.get(c, F.sum)(c).alias(c) for c in measure_cols)
    )


def _mrns_with_patient(tables: Tables) -> DataFrame:
    """Join record numbers to their patients. Doing this first saves a shuffle of the visits."""
    subjects = tables["subject"].selectExpr(
        "id AS subject",
        "id AS patient_id",
        "concat(first_name, ' ', last_name) AS patient_name",
    )
    return join_with_skew_handling(
        tables["subject_mrn"], "id", {"subject": subjects}
    ).selectExpr(
        "id AS subject_mrn", "patient_id", "patient_name", "mrn AS patient_mrn"
    )


def _visits_with_subject(tables: Tables) -> DataFrame:
    mrn_lookup = tables["subject_mrn"].selectExpr("id AS subject_mrn", "subject")
    return join_with_skew_handling(
        tables["booked_visit"], "id", {"subject_mrn": mrn_lookup}
    )


def _left_join_parent(
    tables: Tables, fk: str, aggregates: DataFrame, children: DataFrame
) -> DataFrame:
    """Left join the parent table referenced by ``fk`` to the aggregates of its child rows.

    Spark can split a skewed parent key only in an inner join, so parents without children are
    unioned in separately.
    """
    parents = tables[fk].withColumnRenamed("id", fk)
    unmatched_parents = parents.join(children.select(fk).distinct(), fk, "left_anti")
    return aggregates.join(parents, fk).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregation by ``link`` and ``detail`` whose partial results can be merged.

    ``split_by`` maps each source table to the id column by which it may be partitioned.
    """

    name: str
    link: str
    split_by: dict[str, str]
    count: Callable[..., DataFrame]
    detail: tuple[str, ...] = ()

    @property
    def group(self) -> tuple[str, ...]:
        return (self.link, *self.detail)

    def of(self, tables: Tables) -> DataFrame:
        """Compute the aggregate, merging partial results if ``tables`` has them under ``name``."""
        if self.name not in tables:
            return self.count(tables, *self.group)
        return _merge_partial_aggregates(tables[self.name], self.group)


VISITS_BY_NUMBER = PartialAggregate(
    "visits_by_number", "subject_mrn", {"booked_visit": "id"}, _aggregate_visits
)
VISITS_BY_STUDY = PartialAggregate(
    "visits_by_study", "study", {"booked_visit": "id"}, _aggregate_visits
)
VISITS_BY_TEMPLATE = PartialAggregate(
    "visits_by_template",
    "visit_template",
    {"booked_visit": "id"},
    _aggregate_visits,
    detail=("study",),
)
# Distinct patient counts are additive only if no patient spans two partitions.
PATIENTS_BY_TEMPLATE = PartialAggregate(
    "patients_by_template",
    "visit_template",
    {"subject_mrn": "subject"},
    _count_distinct_patients,
    detail=("study",),
)
ENROLMENTS_BY_STUDY = PartialAggregate(
    "enrolments_by_study",
    "study",
    {"study_subject": "subject", "subject": "id"},
    _aggregate_enrolments,
)
BOOKINGS_BY_RESOURCE = PartialAggregate(
    "bookings_by_resource",
    "resource",
    {"booked_resource": "id"},
    _aggregate_resource_bookings,
)


@dataclass(frozen=True)
class Summary:
    """The definition of a summary table and how it is built.

    ``columns`` holds the types that the reporting database declares; the first column is its
    primary key there. ``key`` lists the columns that actually identify a row uniquely.
    """

    name: str
    build: Callable[[Tables], DataFrame]
    sources: tuple[str, ...]
    key: tuple[str, ...]
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    tallies: tuple[PartialAggregate, ...] = ()


APPOINTMENT = Summary(
    "appointment_summary",
    appointment_summary,
    sources=("booked_visit", "subject_mrn", "subject", *NAMED_LINKS),
    key=("appointment_id",),
    columns={
        "appointment_id": "bigint",
        "patient_id": "bigint",
        "patient_name": "varchar(255)",
        "patient_mrn": "varchar(50)",
        "scheduled_start_time": "datetime",
        "scheduled_end_time": "datetime",
        "visit_type": "varchar(255)",
        "visit_template": "varchar(255)",
        "study_name": "varchar(255)",
        "appointment_status": "varchar(255)",
        "appointment_status_reason": "varchar(255)",
        "comment": "text",
    },
)
PATIENT = Summary(
    "patient_summary",
    patient_summary,
    sources=("subject", "subject_mrn", "booked_visit"),
    tallies=(VISITS_BY_NUMBER,),
    key=("subject_id", "mrn"),
    columns={
        "subject_id": "bigint",
        "mrn": "varchar(255)",
        "first_name": "varchar(255)",
        "last_name": "varchar(255)",
        "birthdate": "date",
        "gender": "varchar(32)",
        "total_booked_visits": "int",
        "first_visit": "datetime",
        "last_visit": "datetime",
    },
)
STUDY = Summary(
    "study_summary",
    study_summary,
    sources=("study", "study_subject", "subject", "booked_visit"),
    tallies=(VISITS_BY_STUDY, ENROLMENTS_BY_STUDY),
    key=("study_id",),
    columns={
        "study_id": "bigint",
        "local_id": "varchar(255)",
        "irb": "varchar(255)",
        "name": "varchar(255)",
        "status": "varchar(64)",
        "total_subjects": "int",
        "total_booked_visits": "int",
        "distinct_booked_visits": "bigint",
        "first_visit": "datetime",
        "last_visit": "datetime",
    },
)
VISIT = Summary(
    "visit_summary",
    visit_summary,
    sources=("visit_template", "booked_visit", "study", "subject_mrn"),
    tallies=(VISITS_BY_TEMPLATE, PATIENTS_BY_TEMPLATE),
    key=("visit_id", "study_id"),
    columns={
        "visit_id": "bigint",
        "visit_name": "varchar(255)",
        "study_id": "bigint",
        "study_name": "varchar(255)",
        "total_bookings": "int",
        "unique_subjects": "int",
        "first_scheduled": "datetime",
        "last_scheduled": "datetime",
    },
)
RESOURCE = Summary(
    "resource_summary",
    resource_summary,
    sources=("resource", "booked_resource"),
    tallies=(BOOKINGS_BY_RESOURCE,),
    key=("resource_id",),
    columns={
        "resource_id": "bigint",
        "resource_name": "varchar(255)",
        "total_bookings": "int",
        "total_duration_minutes": "int",
        "first_booking": "datetime",
        "last_booking": "datetime",
    },
    required=("resource_name", "total_bookings"),
)
SUMMARIES = (APPOINTMENT, PATIENT, STUDY, VISIT, RESOURCE)
