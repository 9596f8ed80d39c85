"""Resolve prompts to filters on the scheduling tables and count the matching appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.operators import keywords
from visitlore.operators.balance import (
    join_with_skew_handling,
    join_multiplied,
    linked,
    measured,
)
from visitlore.sources.tables import Tables
from visitlore.sources.workspace import materialize

SOURCES = ("booked_visit", "subject", "subject_mrn", "study", "appointment_status")


def conditions(prompts: DataFrame, statuses: DataFrame, tables: Tables) -> DataFrame:
    """Return each prompt's filters and ``n_appointments``, the number of matching appointments.

    The filters are ``patient_ids``, ``study_ids`` and ``appointment_status``. Each applies only if
    the prompt specifies it. A prompt whose identifiers match no patient selects no appointments.
    """
    filters = (
        prompts.selectExpr(
            "prompt_id", "size(names) + size(mrns) > 0 AS has_identifiers"
        )
        .join(
            _listed(_resolve_patients(prompts, tables), "patient_ids"),
            "prompt_id",
            "left",
        )
        .join(
            _listed(_resolve_studies(prompts, tables["study"]), "study_ids"),
            "prompt_id",
            "left",
        )
        .join(statuses, "prompt_id", "left")
    )
    filters = materialize(filters, "conditions")
    return filters.join(
        _appointment_counts(filters, tables), "prompt_id", "left"
    ).selectExpr(
        "prompt_id",
        "coalesce(patient_ids, array()) AS patient_ids",
        "coalesce(study_ids, array()) AS study_ids",
        "status AS appointment_status",
        "coalesce(n_appointments, 0) AS n_appointments",
    )


def _listed(pairs: DataFrame, output_column: str) -> DataFrame:
    return pairs.groupBy("prompt_id").agg(
        F.sort_array(F.collect_set("id")).alias(output_column)
    )


def _resolve_patients(prompts: DataFrame, tables: Tables) -> DataFrame:
    """Match prompts to patients, prefiltering the large tables to the requested identifiers."""
    tags_sql = "transform(names, name -> 'name:' || name) || transform(mrns, mrn -> 'mrn:' || mrn)"
    prompt_tags = materialize(
        prompts.selectExpr("prompt_id", f"explode({tags_sql}) AS tag"), "identifiers"
    )
    lookups = {"tag": materialize(prompt_tags.select("tag").distinct(), "tags")}
    names = tables["subject"].selectExpr(
        "'name:' || first_name || ' ' || last_name AS tag", "id"
    )
    mrns = tables["subject_mrn"].selectExpr("'mrn:' || mrn AS tag", "subject AS id")
    matched = join_with_skew_handling(
        names.union(mrns), "id", lookups, "left_semi"
    ).distinct()
    existing = tables["subject"].select("id").join(materialize(matched, "named"), "id")
    return join_multiplied(prompt_tags, materialize(existing, "patients"), "tag")


def _resolve_studies(prompts: DataFrame, studies: DataFrame) -> DataFrame:
    study_names = measured(
        studies.select("id", keywords.phrase("name").alias("phrase"))
    )
    phrases = study_names.select("phrase").filter("phrase != ''").distinct()
    mentions = keywords.mentions(prompts, ["prompt_id"], "prompt", phrases)
    return join_multiplied(
        mentions.select("prompt_id", "phrase").distinct(), study_names, "phrase"
    )


def _appointment_counts(filters: DataFrame, tables: Tables) -> DataFrame:
    """Count the matching appointments per prompt without joining prompts to individual visits.

    Visits are pre-aggregated for every filter combination they match, with null meaning no filter.
    Each prompt then sums the counts for its own combinations.
    """
    dimensions = "patient", "study", "status"
    exploded = filters.selectExpr(
        "prompt_id",
        "status",
        "study_ids",
        "explode(if(has_identifiers, patient_ids, array(NULL))) AS patient",
    ).withColumn("study", F.explode_outer("study_ids"))
    patients = materialize(
        filters.select(F.explode("patient_ids")).distinct(), "asked-patients"
    )
    mrns = linked(tables["subject_mrn"], "subject", patients)
    statuses = tables["appointment_status"].selectExpr(
        "id AS appointment_status", "name AS status"
    )
    lookups = {
        "subject_mrn": measured(
            mrns.selectExpr("id AS subject_mrn", "subject AS patient")
        ),
        "appointment_status": measured(statuses),
    }
    cube = (
        join_with_skew_handling(tables["booked_visit"], "id", lookups)
        .groupBy(*dimensions)
        .count()
    )
    for dim in dimensions:
        cube = cube.withColumn(
            dim, F.explode(F.expr(f"array_distinct(array(NULL, {dim}))"))
        )
    join_key = F.struct(*dimensions).alias("conditions")
    counts = materialize(
        cube.groupBy(join_key).agg(F.sum("count").alias("count")), "counts"
    )
    matched = join_multiplied(
        exploded.select("prompt_id", join_key), counts, "conditions"
    )
    return matched.groupBy("prompt_id").agg(F.sum("count").alias("n_appointments"))
