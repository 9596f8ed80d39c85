"""Unicode-aware string expressions and sentence template rendering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Substitute values for ``{name}`` placeholders, returning null if any of them is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)


def render_sentences(
    sentences: Sequence[str | Sequence[str]], values: Mapping[str, Column]
) -> Column:
    """Render sentences and join them with spaces, returning an empty string if none render.

    Each sentence is a template or a sequence of fallback templates in priority order. A template
    is skipped if any value it references is null or empty.
    """
    empty = F.lit("")
    nonempty_values = {name: F.nullif(value, empty) for name, value in values.items()}
    return F.concat_ws(
        " ",
        *(
            (
                render_template(sentence, nonempty_values)
                if isinstance(sentence, str)
                else F.coalesce(
                    *(
                        render_template(template, nonempty_values)
                        for template in sentence
                    )
                )
            )
            for sentence in sentences
        ),
    )
