"""Strict, typed, case-sensitive JSON field extraction using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.functions.binding import let


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Configure the session to keep the last value of a duplicate JSON key, and return ``df``.

    Spark only exposes this as a session config. A micro-batch has its own session, so the config
    is set on both the DataFrame's session and the active one.
    """
    for session in (df.sparkSession, SparkSession.active()):
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return let(
        F.try_parse_json(F.when(text.rlike(r"\A\s*\{"), wrapped)),
        lambda items: F.when(
            F.try_variant_get(items, "$[1]", "string") == sentinel,
            F.try_variant_get(items, "$[0]", "variant"),
        ),
    )


def member(value: Column, path: str) -> Column:
    """Return the variant at a dotted path, or SQL null if missing. JSON nulls are preserved."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def has_keys(value: Column, path: str) -> Column:
    """Check whether the value at the path is a non-empty object. Never returns null."""
    # Casting the values to a type they rarely have makes them null, which avoids copying them.
    keys = F.map_keys(
        F.try_variant_get(value, f"$.{path}", "map<string, array<boolean>>")
    )
    return F.coalesce(F.array_size(keys) > 0, F.lit(False))


def string_member(value: Column, path: str) -> Column:
    """Return the JSON string at the path, or null for any other type."""
    # Any variant can be cast to string, but only a string can be cast to binary.
    return F.try_variant_get(value, f"$.{path}", "binary").cast("string")


def integer_member(value: Column, path: str) -> Column:
    """Return the 64-bit JSON integer at the path, or null for any other type."""
    is_integer = F.schema_of_variant(member(value, path)) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(value, f"$.{path}", "bigint"))


def get_field_as_string(value: Column, path: str) -> Column:
    """Return the value at the path as a string, or null if it is missing or a JSON null."""
    return F.try_variant_get(value, f"$.{path}", "string")
