"""Extract appointment claims from free-text answers.

Answers omit IDs, so a claim describes an appointment by its visit template, plus any study, status
and start time given in the same bullet. Spark matches known names across all lines with equi-joins,
and ``claim_reading`` then parses each line's mentions into claims.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from visitlore.functions.text import WORD_CHARACTERS, words
from visitlore.operators import keywords
from visitlore.operators.claim_reading import (
    CLAIM_FIELDS,
    CANONICAL_NAMES,
    MINUTE,
    OTHER_THAN,
    extract_line_claims,
)
from visitlore.sources.workspace import materialize

# A line that starts with a field label is a continuation of the previous line.
_LINE_END = r"(?i)\n(?![ \t]*(?:[-*•][ \t]+)?\**(?:study|status|time|date)\**:)"

_TEXT_FIELDS = dict.fromkeys([*CLAIM_FIELDS, OTHER_THAN], pa.string())
_CLAIMS = pa.list_(pa.struct(_TEXT_FIELDS | dict.fromkeys([MINUTE, "n"], pa.int64())))


def claims(answers: DataFrame, key: str, entries: DataFrame) -> DataFrame:
    """Return one row per claim in each ``answer``: ``n`` appointments with these ``CLAIM_FIELDS``.

    Field values are phrases, or null if not stated. A name that appears in no entry is kept as is,
    so the claim will be unsupported. The template is empty for a visit described as having none.
    A claim may also include a negated status (``other_than``) and a start time (``minute``).
    """
    lines = answers.select(
        key, F.posexplode(F.split("answer", _LINE_END)).alias("line", "text")
    )
    synonyms = pa.table(list(map(list, zip(*CANONICAL_NAMES))), ["field", "phrase"])
    vocabulary = keywords.build_vocabulary(entries, CLAIM_FIELDS).select(
        "field", "phrase"
    )
    vocabulary = vocabulary.union(answers.sparkSession.createDataFrame(synonyms))
    line_mentions = (
        keywords.mentions(
            lines, [key, "line"], "text", materialize(vocabulary.distinct(), "names")
        )
        .groupBy(key, "line")
        .agg(F.collect_list(F.struct("start", "length", "field")).alias("mentions"))
    )

    @F.arrow_udf(from_arrow_type(_CLAIMS))
    def parse_claims(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_line_claims(**line) for line in batch.to_pylist()], _CLAIMS
        )

    gaps = F.split(F.lower("text"), f"[{WORD_CHARACTERS}]+")
    line = F.struct(
        "text", words("text").alias("words"), gaps.alias("gaps"), "mentions"
    )
    return lines.join(line_mentions, [key, "line"], "left").select(
        key, F.inline(parse_claims(line))
    )
