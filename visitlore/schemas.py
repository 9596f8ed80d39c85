"""Schemas, table names and topic names of the input data."""

EMBEDDING_DIM = 384

TOPIC_PREFIX = "appointments"
DATABASE = "scheduler"


def topic_of(table: str) -> str:
    """Return the CDC topic name for a table in the scheduling database."""
    return f"{TOPIC_PREFIX}.{DATABASE}.{table}"


SUMMARY_TOPIC = topic_of("appointment_summary")


def ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL struct type."""
    return f"struct<{ddl(columns)}>"


# Appointment record in change events and the vector collection. Times are epoch milliseconds.
RECORD_SCHEMA = {
    "appointment_id": "bigint",
    "patient_id": "bigint",
    "patient_name": "string",
    "patient_mrn": "string",
    "scheduled_start_time": "bigint",
    "scheduled_end_time": "bigint",
    "visit_type": "string",
    "visit_template": "string",
    "study_name": "string",
    "appointment_status": "string",
    "appointment_status_reason": "string",
    "comment": "string",
}
RECORD_TIME_COLUMNS = ("scheduled_start_time", "scheduled_end_time")
# Entry columns used to match the patient mentioned in a question.
PATIENT_COLUMNS = ("metadata.patient_name", "metadata.patient_mrn")

# The (id, name) lookup tables of the scheduling database. Snapshots union them into lookup_name.
LOOKUP_KINDS = (
    "visit_template",
    "visit_type",
    "appointment_status",
    "appointment_status_reason",
    "resource",
)

# Scheduling database schemas. Foreign key columns are named after the table they reference.
SCHEDULING_SCHEMAS = {
    "booked_visit": {
        "id": "bigint",
        "subject_mrn": "bigint",
        "study": "bigint",
        "visit_template": "bigint",
        "visit_type": "bigint",
        "appointment_status": "bigint",
        "appointment_status_reason": "bigint",
        "scheduled_start_time": "timestamp_ntz",
        "scheduled_end_time": "timestamp_ntz",
        "comment": "string",
    },
    "subject": {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "birthdate": "date",
        "gender": "string",
    },
    "subject_mrn": {"id": "bigint", "subject": "bigint", "mrn": "string"},
    "study": {
        "id": "bigint",
        "local_id": "string",
        "irb": "string",
        "name": "string",
        "status": "string",
    },
    "study_subject": {"study": "bigint", "subject": "bigint"},
    "booked_resource": {
        "id": "bigint",
        "resource": "bigint",
        "duration": "bigint",
        "scheduled_start_time": "timestamp_ntz",
        "scheduled_end_time": "timestamp_ntz",
    },
    **{kind: {"id": "bigint", "name": "string"} for kind in LOOKUP_KINDS},
}

# Schemas of the Parquet tables in a data directory.
FILE_SCHEMAS = {
    **{
        name: columns
        for name, columns in SCHEDULING_SCHEMAS.items()
        if name not in LOOKUP_KINDS
    },
    "lookup_name": {"id": "bigint", "kind": "string", "name": "string"},
    "change_message": {
        "seq": "bigint",
        "topic": "string",
        "logged_at": "timestamp_ntz",
        "value": "string",
    },
    "vector_entry": {
        "record_id": "string",
        "document": "string",
        "embedding": "array<float>",
        "metadata": to_struct_ddl(RECORD_SCHEMA),
    },
    "query_request": {
        "prompt_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
        "embedding": "array<float>",
        "wanted": "struct<patient_id: bigint, study_id: bigint, appointment_status: string>",
    },
    "model_reply": {
        "reply_id": "bigint",
        "prompt_id": "bigint",
        "model_name": "string",
        "setup": "string",
        "http_status": "int",
        "body": "string",
        "grade": "string",
    },
    "saved_answer": {"answer_id": "bigint", "prompt_id": "bigint", "answer": "string"},
    "training_pair": {
        "pair_id": "bigint",
        "query_text": "string",
        "passage": "string",
        "label": "double",
        "query_embedding": "array<float>",
        "passage_embedding": "array<float>",
    },
}
