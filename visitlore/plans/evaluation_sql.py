"""DuckDB reference queries for the exact evaluation jobs."""

from visitlore.plans.search_sql import (
    FILTERED_HITS_SQL,
    NEAREST_BY_DISTANCE_SQL,
    THRESHOLD_HITS_SQL,
)
from visitlore.plans.shared_sql import trim_sql, is_valid_vector_sql

_VALID_PAIRS_SQL = f"""(
    SELECT label, list_inner_product(a, b) AS score,
           sqrt(list_inner_product(a, a)) * sqrt(list_inner_product(b, b)) AS lengths
    FROM (SELECT label, [coalesce(x, 0)::DOUBLE FOR x IN list_resize(query_embedding, 384)] AS a,
                 [coalesce(x, 0)::DOUBLE FOR x IN list_resize(passage_embedding, 384)] AS b
          FROM training_pair
          WHERE {is_valid_vector_sql("query_embedding")} AND {is_valid_vector_sql("passage_embedding")}))"""

_COSINE_SIMILARITIES_SQL = f"(SELECT label, score / lengths AS cosine FROM {_VALID_PAIRS_SQL} WHERE lengths > 0)"

COSINE_LOSSES_SQL = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM training_pair) - count(*) AS n_skipped,
       avg(error) AS loss, avg(error) FILTER (label = 1) AS positive_loss,
       avg(error) FILTER (label = 0) AS negative_loss
FROM (SELECT label, pow(cosine - label, 2) AS error FROM {_COSINE_SIMILARITIES_SQL})
"""

CORRELATIONS_SQL = f"""
SELECT count(*) AS n_scored, nullif(corr(cosine, label), 'NaN') AS pearson,
       nullif(corr(cosine_rank, label_rank), 'NaN') AS spearman
FROM (SELECT *,
          rank() OVER (ORDER BY cosine) + count(*) OVER (PARTITION BY cosine) / 2 AS cosine_rank,
          rank() OVER (ORDER BY label) + count(*) OVER (PARTITION BY label) / 2 AS label_rank
      FROM {_COSINE_SIMILARITIES_SQL})
"""

PRECISION_RECALL_SQL = f"""
SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS true_pos,
       count(*) FILTER (label != 1 AND score >= threshold_pct / 100) AS false_pos,
       count(*) FILTER (label = 1 AND score < threshold_pct / 100) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS pair_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS pair_recall
FROM range(0, 101, 5) AS steps(threshold_pct) LEFT JOIN {_VALID_PAIRS_SQL} ON true
GROUP BY threshold_pct
"""

_GRADE_WEIGHTS_SQL = """(VALUES ('Correct', 1.0::DOUBLE), ('Partially Correct', 0.5), ('Incorrect', 0.0))
    AS grades(category, weight)"""
_GRADE_JOIN_CONDITION = f"lower({trim_sql('grade')}) = lower(category)"
_GRADE_COUNT_EXPRS = """count(*) FILTER (weight = 1) AS n_correct,
    count(*) FILTER (weight = 0.5) AS n_partial, count(*) FILTER (weight = 0) AS n_incorrect"""

SYSTEM_SCORES_SQL = f"""
SELECT dimension, system_name, {_GRADE_COUNT_EXPRS}, count(*) AS n_graded,
       sum(weight) AS weighted_score, avg(weight) AS score_ratio
FROM (SELECT weight, unnest(['model', 'setup']) AS dimension,
             unnest([model_name, setup]) AS system_name
      FROM model_reply JOIN {_GRADE_WEIGHTS_SQL} ON {_GRADE_JOIN_CONDITION})
WHERE system_name IS NOT NULL GROUP BY ALL
"""

GRADES_BY_SETUP_SQL = f"""
SELECT category, count(*) FILTER (setup = 'l2_top5') AS l2_top5,
       count(*) FILTER (setup = 'ip_050') AS ip_050,
       count(*) FILTER (setup = 'filtered_040') AS filtered_040,
       count(reply_id) - l2_top5 - ip_050 - filtered_040 AS other_setups
FROM {_GRADE_WEIGHTS_SQL} LEFT JOIN model_reply ON {_GRADE_JOIN_CONDITION} GROUP BY category
"""

PAIRED_SCORES_SQL = f"""
WITH tries AS (
    SELECT * FROM model_reply JOIN {_GRADE_WEIGHTS_SQL} ON {_GRADE_JOIN_CONDITION}
    QUALIFY row_number() OVER (
        PARTITION BY model_name, setup, prompt_id ORDER BY reply_id DESC) = 1)
SELECT model_name, a.setup AS setup_a, b.setup AS setup_b, count(*) AS n_prompts,
       sum(a.weight) AS score_a, sum(b.weight) AS score_b,
       count(*) FILTER (a.weight > b.weight) AS wins_a,
       count(*) FILTER (b.weight > a.weight) AS wins_b
FROM tries AS a JOIN tries AS b USING (model_name, prompt_id) WHERE a.setup < b.setup GROUP BY ALL
"""

_QUESTIONS_SQL = """(
    SELECT prompt_id, wanted, (SELECT name FROM study WHERE id = wanted.study_id) AS wanted_study
    FROM query_request
    WHERE coalesce(wanted.patient_id, wanted.study_id, len(wanted.appointment_status))
        IS NOT NULL)"""

GROUND_TRUTH_SQL = f"""(
    SELECT prompt_id, record_id, metadata FROM {_QUESTIONS_SQL}, vector_entry
    WHERE (wanted.patient_id IS NULL OR wanted.patient_id = metadata.patient_id)
      AND (wanted.study_id IS NULL OR wanted_study = metadata.study_name)
      AND (wanted.appointment_status IS NULL
           OR wanted.appointment_status = metadata.appointment_status))"""


def _grade_hits_sql(hits_sql: str) -> str:
    return f"""
        WITH compared AS (
            SELECT prompt_id, truth.record_id AS true_id, hit.record_id AS hit_id
            FROM {GROUND_TRUTH_SQL} AS truth FULL JOIN ({hits_sql}) AS hit USING (prompt_id, record_id))
        SELECT prompt_id, count(true_id) AS n_true, count(hit_id) AS n_retrieved,
               count(*) FILTER (true_id = hit_id) AS n_both,
               CASE WHEN n_true = n_both AND n_retrieved = n_both THEN 'Correct'
                    WHEN n_both > 0 THEN 'Partially Correct' ELSE 'Incorrect' END AS grade,
               n_both / nullif(n_retrieved, 0) AS hit_precision,
               n_both / nullif(n_true, 0) AS hit_recall
        FROM {_QUESTIONS_SQL} LEFT JOIN compared USING (prompt_id) GROUP BY prompt_id"""


RETRIEVAL_GRADES_SQL = _grade_hits_sql(FILTERED_HITS_SQL)

_HITS_SQL_BY_SETUP = {
    "l2_top5": NEAREST_BY_DISTANCE_SQL,
    "ip_050": THRESHOLD_HITS_SQL,
    "filtered_040": FILTERED_HITS_SQL,
}

SETUP_SCORES_SQL = " UNION ALL ".join(
    f"""SELECT '{setup}' AS setup, {_GRADE_COUNT_EXPRS},
               coalesce(sum(weight), 0) AS weighted_score, avg(weight) AS score_ratio
        FROM ({_grade_hits_sql(hits_sql)}) JOIN {_GRADE_WEIGHTS_SQL} ON grade = category"""
    for setup, hits_sql in _HITS_SQL_BY_SETUP.items()
)

ANSWER_FAULTS_SQL = " UNION ALL ".join(
    f"""SELECT reply_id, prompt_id, model_name, setup, category AS grade,
               n_true - n_both AS n_missed, n_retrieved - n_both AS n_extra,
               CASE WHEN category = 'Correct' THEN 'none'
                    WHEN searched.grade = 'Correct' THEN 'generator' ELSE 'retrieval' END AS fault
        FROM (FROM model_reply JOIN {_GRADE_WEIGHTS_SQL} ON {_GRADE_JOIN_CONDITION})
        JOIN ({_grade_hits_sql(hits_sql)}) AS searched USING (prompt_id) WHERE setup = '{setup}'"""
    for setup, hits_sql in _HITS_SQL_BY_SETUP.items()
)
