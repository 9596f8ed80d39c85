"""Retrieve records for raw requests: validation, patient and keyword filtering, and search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import with_column_evaluated_once
from visitlore.functions.identifiers import extract_patient_identifiers
from visitlore.functions.json_values import (
    allow_duplicate_keys,
    parse_object,
    string_member,
)
from visitlore.functions.vectors import is_valid_vector
from visitlore.operators import keywords
from visitlore.operators.balance import join_with_skew_handling
from visitlore.operators.blocks import Selection
from visitlore.operators.conditions import OneOf
from visitlore.operators.search_index import SearchIndex
from visitlore.operators.similarity import nearest, with_entry_columns
from visitlore.schemas import EMBEDDING_DIM, PATIENT_COLUMNS
from visitlore.sources.pruning import one_of
from visitlore.sources.workspace import materialize, materialize_with_count

# The service retrieves the top 10 records per prompt, with a minimum score of 0.4.
CONTEXT_SIZE = 10
SCORE_THRESHOLD = 0.4
SERVICE_SELECTION = Selection(CONTEXT_SIZE, SCORE_THRESHOLD)

MISSING_PROMPT = "Missing 'prompt' in request body"

# Patient scopes. The wildcard '*' is given to every entry and to prompts without identifiers.
_PROMPT_SCOPES = """if(size(names) + size(mrns) = 0, array('*'), array_union(
    transform(names, name -> 'name:' || name), transform(mrns, mrn -> 'mrn:' || mrn)))"""
_ENTRY_SCOPES = """array_compact(
    array('*', 'name:' || metadata.patient_name, 'mrn:' || metadata.patient_mrn))"""


def with_prompt(requests: DataFrame) -> DataFrame:
    """Add the ``prompt`` column; null unless the body is a JSON object with a string prompt."""
    prompt = string_member(parse_object(F.col("body")), "prompt")
    return with_column_evaluated_once(allow_duplicate_keys(requests), "prompt", prompt)


def valid_prompts(requests: DataFrame) -> DataFrame:
    """Return valid requests with their ``prompt`` and extracted patient ``names`` and ``mrns``."""
    valid = with_prompt(requests).filter("prompt IS NOT NULL")
    return valid.select(
        "*", F.inline(F.array(extract_patient_identifiers(F.col("prompt"))))
    )


def patient_matches(prompts: DataFrame, entries: DataFrame) -> DataFrame:
    """Match prompts to entries by patient identifier, flagging which identifier types matched."""
    entry_scopes = entries.selectExpr("record_id", f"explode({_ENTRY_SCOPES}) AS scope")
    prompt_scopes = prompts.selectExpr(
        "prompt_id", f"explode({_PROMPT_SCOPES}) AS scope"
    )
    prompt_scopes = materialize(prompt_scopes.filter("scope != '*'"), "identifiers")
    return (
        join_with_skew_handling(
            entry_scopes.filter("scope != '*'"),
            "record_id",
            {"scope": prompt_scopes},
            "inner",
        )
        .groupBy("prompt_id", "record_id")
        .agg(
            *(
                F.expr(f"any(startswith(scope, '{kind}:')) AS by_{kind}")
                for kind in ("name", "mrn")
            )
        )
    )


def candidate_counts(
    prompts: DataFrame, entries: DataFrame, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Return ``n_candidates`` for each prompt that has candidates, without enumerating them.

    Entries are counted per scope, and MRN scopes are further grouped by patient name. To avoid
    double counting, an MRN count is excluded if the prompt also contains that patient name.
    """
    counts = (
        entries.filter(is_valid_vector("embedding", width))
        .selectExpr("metadata.patient_name", f"explode({_ENTRY_SCOPES}) AS scope")
        .groupBy(
            "scope",
            F.expr("if(scope LIKE 'mrn:%', 'name:' || patient_name, NULL) AS within"),
        )
        .count()
    )
    prompt_scopes = prompts.filter(is_valid_vector("embedding", width)).selectExpr(
        "prompt_id", f"explode({_PROMPT_SCOPES}) AS scope"
    )
    prompt_scopes = materialize(prompt_scopes, "identifiers")
    return (
        join_with_skew_handling(prompt_scopes, "prompt_id", {"scope": counts}, "inner")
        .join(
            prompt_scopes.toDF("prompt_id", "within"),
            ["prompt_id", "within"],
            "left_anti",
        )
        .groupBy("prompt_id")
        .agg(F.expr("sum(count) AS n_candidates"))
    )


def filtered_search(
    prompts: DataFrame,
    entries: DataFrame,
    selection: Selection = SERVICE_SELECTION,
    index: SearchIndex | None = None,
    columns: Sequence[str] = (),
    useful: float = -math.inf,
    **options,
) -> DataFrame:
    """Run ``nearest`` over the records of each prompt's patients, or all records if it names none.

    The filter is applied before the search, so other patients' records never displace a named
    patient's, and unmatched identifiers return no hits. Prompts without identifiers dominate the
    cost. If an ``index`` of the entries is given, it serves those prompts with ``useful`` as its
    score cutoff, while patient-specific searches remain exact. Alternatively, both inputs can have
    ``open_scopes``, which limits those prompts to entries that share one of their scopes.
    """
    queries = _with_scopes(prompts, _PROMPT_SCOPES)
    corpus = _with_scopes(entries, _ENTRY_SCOPES)
    options["in_scopes"] = _patient_scope_filter
    if index is None:
        return nearest(queries, corpus, selection, columns=columns, **options)

    is_wildcard = F.array_contains("scopes", "*")
    patient_entries = corpus.withColumn("scopes", F.array_remove("scopes", "*"))
    exact_hits = nearest(
        queries.filter(~is_wildcard), patient_entries, selection, **options
    )
    hits = exact_hits.unionByName(
        index.search(queries.filter(is_wildcard), selection, useful=useful)
    )
    hits, n_hits = materialize_with_count(hits, "hits")
    return with_entry_columns(hits, entries, columns, n_hits)


def keyword_filtered_search(
    prompts: DataFrame,
    entries: DataFrame,
    selection: Selection = SERVICE_SELECTION,
    fields: Sequence[str] = keywords.KEYWORD_FIELDS,
    **options,
) -> DataFrame:
    """Search like ``filtered_search``, also filtering each field to any values a prompt mentions.

    Prompts are joined to entries on patient, falling back to the first field with a mention. The
    other fields filter those pairs, which avoids a Cartesian product of the value lists.
    """
    mentions = (
        keywords.mentioned_phrases(prompts, keywords.build_vocabulary(entries, fields))
        .groupBy("prompt_id")
        .agg(
            *(
                F.expr(f"collect_list(if(field = '{f}', phrase, NULL)) AS {f}s")
                for f in fields
            )
        )
    )
    when_clauses = " ".join(
        f"WHEN size({f}s) > 0 THEN transform({f}s, phrase -> '{f}:' || phrase)"
        for f in fields
    )
    queries = prompts.join(mentions, "prompt_id", "left").selectExpr(
        "prompt_id",
        "embedding",
        *(f"{field}s" for field in fields),
        f"""CASE WHEN size(names) + size(mrns) > 0 THEN {_PROMPT_SCOPES} {when_clauses}
                 ELSE array('*') END AS scopes""",
    )
    field_scopes = ", ".join(f"'{field}:' || {field}" for field in fields)
    corpus = entries.withColumns(
        {field: keywords.phrase(f"metadata.{field}") for field in fields}
    )
    scopes = F.expr(f"{_ENTRY_SCOPES} || array_compact(array({field_scopes}))")
    corpus = corpus.withColumn("scopes", scopes)
    keyword_selection = replace(
        selection, conditions=tuple(OneOf(f"{field}s", field) for field in fields)
    )
    return nearest(
        materialize(queries, "scoped-prompts"), corpus, keyword_selection, **options
    )


def _with_scopes(rows: DataFrame, scopes: str) -> DataFrame:
    if "open_scopes" in rows.columns:
        scopes = (
            f"flatten(transform({scopes}, s -> if(s = '*', open_scopes, array(s))))"
        )
    return rows.withColumn("scopes", F.expr(scopes))


def _patient_scope_filter(scopes: Sequence[str]) -> Column:
    """Build an IN-list filter on name and MRN; always true if any scope is not a patient scope."""
    prefixes = "name:", "mrn:"
    names, mrns = (
        [s.removeprefix(p) for s in scopes if s.startswith(p)] for p in prefixes
    )
    if len(names) + len(mrns) < len(scopes):
        return F.lit(True)
    name_filter, mrn_filter = map(one_of, PATIENT_COLUMNS, (names, mrns))
    return name_filter | mrn_filter
