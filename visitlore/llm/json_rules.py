"""Strict parsing, canonical serialisation and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
# Maps each JSON Schema limit keyword to the type it applies to and a predicate on (value, limit).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_CHOICE_KEYWORDS = {"type", "enum", "const", "anyOf"}
_STRUCTURE_KEYWORDS = {"required", "properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

_ENCODER = json.JSONEncoder(ensure_ascii=False)

RESULT_KEY = "$result"


def parse(text: str) -> Any:
    """Parse JSON, raising ``ValueError`` if it is malformed or has no ``canonical`` form.

    Duplicate keys are rejected too. Python's parser raises ``RecursionError`` on values nested
    many thousands of levels deep.
    """

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("An object repeats a key")
        return members

    value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    canonical(value)
    return value


def canonical(value: Any) -> str:
    """Serialise a value as RFC 8785 canonical JSON, except that integers keep full precision.

    Raises ``ValueError`` for values JSON cannot represent: infinities, NaN and unpaired surrogates.
    """
    fragments, stack = [], [("", value)]
    while stack:
        prefix, *node = stack.pop()
        fragments.append(prefix)
        match node:
            case [dict(members)]:
                keys = sorted(members, key=lambda key: key.encode("utf-16-be"))
                brackets, children = "{}", [
                    (f"{_format_scalar(key)}:", members[key]) for key in keys
                ]
            case [list(items)]:
                brackets, children = "[]", [("", item) for item in items]
            case _:
                fragments += map(_format_scalar, node)
                continue
        fragments.append(brackets[0])
        entries = [
            ("," * bool(index) + key, item)
            for index, (key, item) in enumerate(children)
        ]
        stack += [(brackets[1],), *reversed(entries)]
    return "".join(fragments).encode().decode()


def get_referenced_call_id(value: Any) -> str | None:
    """Return the call id of a ``{"$result": id}`` reference, or ``None`` for any other value."""
    call_id = (
        value.get(RESULT_KEY) if isinstance(value, dict) and len(value) == 1 else None
    )
    return call_id if isinstance(call_id, str) else None


def iter_references(value: Any) -> Iterator[str]:
    """Yield the call id of every result reference in a value, at any depth."""
    stack = [value]
    while stack:
        if (call_id := get_referenced_call_id(node := stack.pop())) is not None:
            yield call_id
        stack += _parts(node)


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _CHOICE_KEYWORDS
        - _STRUCTURE_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {', '.join(sorted(unknown))}")
    element_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *element_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation.

    An unresolved result reference is valid wherever a value is allowed.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or get_referenced_call_id(value) is not None:
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, dict):
        missing = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key}: required" for key in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key, child in value.items():
            yield from violations(
                child, properties.get(key, additional_schema), f"{path}.{key}"
            )
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from violations(child, schema.get("items", True), f"{path}[{index}]")


def _format_scalar(value: Any) -> str:
    if not isinstance(value, float):
        return _ENCODER.encode(value)
    if not math.isfinite(value):
        raise ValueError("A number is not finite")
    use_fixed_point = not value or 1e-6 <= abs(value) < 1e21
    return format(
        Decimal(repr(value + 0.0)).normalize(), "f" if use_fixed_point else "e"
    )


def _parts(value: Any) -> Iterable[Any]:
    return (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )


def _satisfies_keyword(value: Any, keyword: str, rule: Any) -> bool:
    json_type = _TYPE_NAMES[type(value)]
    if keyword == "type":
        allowed = [rule] if isinstance(rule, str) else rule
        return (
            json_type in allowed
            or json_type == "number"
            and "integer" in allowed
            and value % 1 == 0
        )
    if keyword in ("enum", "const"):
        return canonical(value) in map(canonical, rule if keyword == "enum" else [rule])
    if keyword == "anyOf":
        return any(not any(violations(value, subschema)) for subschema in rule)
    applies_to, predicate = _LIMIT_KEYWORDS.get(keyword, (None, None))
    return json_type != applies_to or bool(predicate(value, rule))
