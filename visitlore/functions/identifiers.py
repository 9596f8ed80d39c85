"""Build record keys and extract encrypted patient identifiers from prompts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.functions.binding import let
from visitlore.functions.json_values import get_field_as_string

ID_FIELDS = ("appointment_id",)

# An encrypted value: 20 or more base64 characters followed by "==". Matching only from the start
# of a base64 sequence, without backtracking, keeps the search linear in the length of the text.
TOKEN_PATTERN = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+=="
_WHITE_SPACE = r"\p{IsWhite_Space}"


def build_record_key(row_image: Column, id_fields: Sequence[str] = ID_FIELDS) -> Column:
    """Concatenate a JSON row's ids with ``_``, flattening arrays; return null if it has none."""
    parts = [
        F.coalesce(
            F.try_variant_get(row_image, f"$.{field}", "array<string>"),
            F.array(get_field_as_string(row_image, field)),
        )
        for field in id_fields
    ]
    return let(
        F.array_compact(F.concat(*parts)),
        lambda values: F.when(F.size(values) > 0, F.array_join(values, "_")),
    )


def extract_patient_identifiers(
    prompt: Column, token_pattern: str = TOKEN_PATTERN
) -> Column:
    """Return a struct of the ``names`` and ``mrns`` (medical record numbers) in a prompt.

    Two tokens separated by one whitespace character form a name; any other token is an MRN.
    """
    identifiers = F.regexp_extract_all(
        prompt, F.lit(f"{token_pattern}(?:{_WHITE_SPACE}{token_pattern})?"), 0
    )
    return let(
        identifiers,
        lambda matches: F.struct(
            F.filter(matches, lambda match: match.rlike(_WHITE_SPACE)).alias("names"),
            F.filter(matches, lambda match: ~match.rlike(_WHITE_SPACE)).alias("mrns"),
        ),
    )
