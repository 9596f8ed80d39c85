"""Tests for fuzzy keyword matching. The misspelt prompts and the names are synthetic."""

import random
import re
from functools import cache

from tests.support import (
    make_entry,
    get_query_plan,
    make_request,
    collect_sorted_rows,
    run_sql,
    write_data,
)
from visitlore.operators.keywords import KEYWORD_FIELDS
from visitlore.plans import search, search_sql


@cache
def edits_between(one, other, most):
    """Return the Levenshtein distance if it is within ``most``, otherwise a value above ``most``."""
    while one and one[:1] == other[:1]:
        one, other = one[1:], other[1:]
    if not (one and other and most):
        return max(len(one), len(other))
    suffix_pairs = (one[1:], other), (one, other[1:]), (one[1:], other[1:])
    return 1 + min(edits_between(*pair, most - 1) for pair in suffix_pairs)


def brute_force_span_matches(prompts, keywords):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    rows = []
    phrases = {keyword: " ".join(tokenize(keyword[1])) for keyword in keywords}
    for prompt_id, prompt in prompts:
        tokens, matches = tokenize(prompt), []
        ranges = (
            range(start, stop)
            for stop in range(len(tokens) + 1)
            for start in range(stop)
        )
        spans = [
            (indices, " ".join(tokens[indices.start : indices.stop]))
            for indices in ranges
        ]
        spans = [
            span
            for span in spans
            if len(span[1]) <= max(map(len, phrases.values())) + 2
        ]
        for keyword, phrase in phrases.items():
            max_edits = (len(phrase) >= 6) + (len(phrase) >= 12)
            candidates = (
                (indices, span)
                for indices, span in spans
                if abs(len(span) - len(phrase)) <= max_edits
            )
            scored = (
                (keyword, set(indices), edits_between(span, phrase, max_edits))
                for indices, span in candidates
            )
            matches += [match for match in scored if match[2] <= max_edits]
        for keyword in {match[0] for match in matches}:
            keyword_matches = [match[1:] for match in matches if match[0] == keyword]
            other_matches = [
                match[1:]
                for match in matches
                if match[0] != keyword and match[0][0] == keyword[0]
            ]
            is_closest = any(
                not any(
                    indices & other_indices and other_dist < dist
                    for other_indices, other_dist in other_matches
                )
                for indices, dist in keyword_matches
            )
            rows.append(
                (
                    prompt_id,
                    *keyword,
                    min(dist for _, dist in keyword_matches),
                    is_closest,
                )
            )
    return sorted(rows)


def test_fuzzy_search_matches_brute_force_on_random_typos(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, rng.randrange(len(text) + 1), len(text)])
            replacement = rng.choice(["", " ", "a", "é", "𝒳"])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        return text

    lengths = [*range(1, 16), *range(4, 14), 27, 28, 29, 31, 200]
    values = ["".join(rng.choices("aabbé1 ", k=length)) for length in lengths]
    values += [
        *map(add_typos, values),
        "Day 1 Scan",
        "DAY-1 scan",
        "Day 2 Scan",
        "--",
        "",
    ]
    keywords = {(rng.choice(KEYWORD_FIELDS), value) for value in values}
    prompts = [
        (n, ", ".join(map(add_typos, rng.choices(values, k=3)))) for n in range(150)
    ]
    prompts += [(-1, ""), (-2, "day 1 scan?"), (-3, "xyz " * 200 + "dai 2 scan")]
    data_dir = write_data(
        tmp_path,
        query_request=[make_request(*prompt, None) for prompt in prompts],
        vector_entry=[
            make_entry(str(n), None, **dict([keyword]))
            for n, keyword in enumerate([*keywords] * 2)
        ],
    )
    matches_df = search.misspelt_keyword_match(spark, data_dir)
    assert collect_sorted_rows(matches_df) == brute_force_span_matches(
        prompts, keywords
    )
    assert not re.search(
        "CartesianProduct|NestedLoop|Python", get_query_plan(matches_df)
    )


def test_fuzzy_search_matches_brute_force_on_sample_prompts(spark, sample_dir):
    prompts = run_sql(
        f"FROM ({search_sql.VALIDATED_REQUESTS_SQL}) WHERE is_valid", sample_dir
    )
    metadata_rows = run_sql(
        "SELECT metadata.* FROM vector_entry", sample_dir
    ).to_pylist()
    keywords = {
        (field, row[field])
        for row in metadata_rows
        for field in KEYWORD_FIELDS
        if row[field]
    }
    rows = collect_sorted_rows(search.misspelt_keyword_match(spark, sample_dir))
    prompt_rows = [(row["prompt_id"], row["prompt"]) for row in prompts.to_pylist()]
    assert rows == brute_force_span_matches(prompt_rows, keywords)
    exact_matches = run_sql(search_sql.KEYWORD_MATCHES_SQL, sample_dir).to_pylist()
    assert [row[:3] for row in rows if not row[3]] == sorted(
        tuple(row.values()) for row in exact_matches
    )
