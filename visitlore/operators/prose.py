"""Render appointments as text: index documents, and training passages and queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import let, with_column_evaluated_once
from visitlore.functions.text import render_sentences, strip
from visitlore.functions.times import format_epoch_millis
from visitlore.schemas import RECORD_SCHEMA, RECORD_TIME_COLUMNS

# Sentence templates for indexed documents. Existing collections and fine-tuned encoders depend on
# the exact wording, including the repeated "with".
INDEX_SENTENCES = (
    "This appointment is part of the clinical study titled '{study_name}'.",
    (
        "It was scheduled for patient with with name '{patient_name}'.",
        "It was scheduled for patient with ID {patient_id}.",
    ),
    "The type of visit is categorized as '{visit_type}'.",
    "The visit follows the template '{visit_template}'.",
    "The appointment was originally scheduled from {scheduled_start_time} to {scheduled_end_time}.",
    (
        "The current status is '{appointment_status}' due to '{appointment_status_reason}'.",
        "The appointment has a status of '{appointment_status}'.",
    ),
    "Additional comment noted: '{comment}'.",
    "Internal appointment ID is {appointment_id}.",
    "Patient medical record number (MRN): {patient_mrn}.",
)

# Sentence templates for training passages.
TRAINING_SENTENCES = (
    "This appointment belongs to the study '{study_name}'.",
    "It was scheduled for patient '{patient_name}'.",
    "The visit type is '{visit_type}'.",
    "Visit template used was '{visit_template}'.",
    "Scheduled from {scheduled_start_time} to {scheduled_end_time}.",
    "Status: {appointment_status}.",
    "appointment status is because of {appointment_status_reason}.",
    "Comment associated with the appointment is {comment}",
)

# (column, substring, phrase) rules that map an appointment to its query; the first match wins.
INTENT_RULES = (
    (
        "appointment_status_reason",
        "no show",
        "appointments where the patient did not show up",
    ),
    (
        "appointment_status_reason",
        "completed",
        "appointments that were successfully completed",
    ),
    (
        "appointment_status_reason",
        "equip",
        "appointments cancelled due to equipment failure",
    ),
    ("appointment_status", "checked-in", "appointments where patient was checked in"),
    (
        "appointment_status",
        "checked-out",
        "appointments where patient completed their visit",
    ),
    ("appointment_status", "cancel", "cancelled appointments"),
    ("appointment_status", "scheduled", "appointments that are still scheduled"),
)
DEFAULT_INTENT = "patient appointments"

# Replacements used to paraphrase a query. Each is applied independently to the original query.
REWRITES = (
    ("appointments", "visits"),
    ("appointments", "appointment records"),
    ("cancelled", "canceled"),
    ("that were", ""),
    ("patient", "subject"),
)


def index_text(struct_column: str, **overrides: Column) -> Column:
    """Render the index document for a record struct; empty if there are no values to render.

    ``overrides`` supplies the text for fields that the struct cannot hold, such as a list of IDs.
    """
    values = {}
    for name, data_type in RECORD_SCHEMA.items():
        if name in overrides:
            values[name] = overrides[name]
        elif name in RECORD_TIME_COLUMNS:
            values[name] = format_epoch_millis(F.col(f"{struct_column}.{name}"))
        elif data_type == "string" and name != "patient_mrn":
            values[name] = strip(f"{struct_column}.{name}")
        else:
            values[name] = F.expr(f"CAST({struct_column}.{name} AS string)")
    return render_sentences(INDEX_SENTENCES, values)


def training_text() -> Column:
    """Render the training passage for an appointment summary row, omitting IDs and the MRN."""
    values = {
        name: F.col(name)
        for name, data_type in RECORD_SCHEMA.items()
        if data_type == "string"
    }
    values["comment"] = strip("comment")
    for name in RECORD_TIME_COLUMNS:
        values[name] = F.expr(f"substring_index(CAST({name} AS string), '.', 1)")
    return render_sentences(TRAINING_SENTENCES, values)


def with_intent(appointments: DataFrame) -> DataFrame:
    """Add the ``base_query`` and ``rule_number`` of each appointment's matching intent rule."""
    rule_number = F.coalesce(
        *(
            F.when(F.lower(column).contains(substring), number)
            for number, (column, substring, _) in enumerate(INTENT_RULES, start=1)
        ),
        F.lit(len(INTENT_RULES) + 1),
    )
    phrases = F.lit([*(phrase for _, _, phrase in INTENT_RULES), DEFAULT_INTENT])
    study = F.nullif(F.lower("study_name"), F.lit(""))
    query = F.concat_ws(" in ", F.element_at(phrases, F.col("rule_number")), study)
    classified = with_column_evaluated_once(appointments, "rule_number", rule_number)
    return classified.withColumn("base_query", strip(query))


def query_variants(base_query: Column) -> Column:
    """Return a deduplicated array of the query, its rewrites and its sentence-case form."""

    def build_variants(query: Column) -> Column:
        rewritten = (
            (
                F.replace(query, F.lit(old), F.lit(new))
                if new
                else strip(F.replace(query, F.lit(old)))
            )
            for old, new in REWRITES
        )
        sentence_case = F.concat(
            F.upper(F.left(query, F.lit(1))), F.lower(F.substr(query, F.lit(2)))
        )
        return F.array_distinct(F.array(query, *rewritten, sentence_case))

    return let(base_query, build_variants)
