"""Parse the name mentions in one line of an answer into claims, handling counts and negation."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import accumulate, chain
from typing import NamedTuple

CLAIM_FIELDS = TEMPLATE, STUDY, STATUS = (
    "visit_template",
    "study_name",
    "appointment_status",
)
OTHER_THAN, MINUTE = "other_than", "minute"

# Canonical statuses and their synonyms.
STATUS_WORDS = {
    "scheduled": ("upcoming",),
    "rescheduled": ("moved", "postponed"),
    "checked in": ("arrived",),
    "checked out": ("finished", "attended"),
    "cancelled": ("canceled", "called off"),
    "hold": ("parked", "on hold"),
}
CANONICAL_NAMES = {
    **{
        (STATUS, word): name
        for name, synonyms in STATUS_WORDS.items()
        for word in (name, *synonyms)
    },
    **{(TEMPLATE, phrase): "" for phrase in ("a visit", "an appointment")},
    **{(STUDY, phrase): "" for phrase in ("an unnamed study", "an unnamed project")},
}
_UNKNOWN = "?"

_ONES = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    " sixteen seventeen eighteen nineteen".split()
)
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_NUMBER_WORDS = {
    **dict(zip(_ONES + _TENS, [*range(20), *range(20, 100, 10)])),
    **{"both": 2, "couple": 2, "pair": 2, "twice": 2, "thrice": 3},
}
_STOP_WORDS = (
    "a|an|the|this|that|their|his|her|any|no|same|other|clinical|research|in|for|under|of|on|at|and"
    "|or|then|now|is|was|i|it|they|visits?|appointments?|study|status"
)
_CAPITALISED = rf"\b(?!(?i:{_STOP_WORDS})\b)[A-Z]\w*"
_STUDY_NOUNS = (
    "study|substudy|trial|cohort|registry|pilot|extension|crossover|project|protocol"
)
_VISIT_NOUNS = "visits|appointments|bookings|slots"
_NUMBER = rf"(\d{{1,3}}|(?:{'|'.join(_TENS)})[\s-](?:{'|'.join(_ONES[1:10])})|{'|'.join(_NUMBER_WORDS)})"
_QUOTED = r"""['"“‘](?P<name>.+?)['"”’](?!\w)"""
_TIME_FORMATS = {
    r"\d\d\.\d\d\.\d{4} \d\d:\d\d": "%d.%m.%Y %H:%M",
    r"\d{4}-\d\d-\d\d \d\d:\d\d": "%Y-%m-%d %H:%M",
    r"[a-z]{3,9} \d\d?, \d{4} at \d\d?:\d\d [ap]m": "%B %d, %Y at %I:%M %p",
}


def _pattern(text: str) -> re.Pattern:
    return re.compile(text.replace(" ", r"\s+"), re.IGNORECASE | re.DOTALL)


def _labelled_value_patterns(labels: str, quote_prefixes: str) -> list[re.Pattern]:
    """Build patterns that capture an entire record field or quoted value as a single name."""
    record_patterns = (
        rf"\b(?:{labels}): (?P<name>[^|]*)(?=\|)",
        rf"\| (?:{labels}): (?P<name>[^|]*)",
    )
    return [
        *map(_pattern, record_patterns),
        _pattern(rf"\b(?:{labels}|{quote_prefixes}):? {_QUOTED}"),
    ]


# Free text such as comments and reasons can contain any words and does not identify an appointment.
_IGNORED_TEXT = _pattern(
    rf"\b(?:comment noted: '.*'|(?:due to|name|categorized as) {_QUOTED}"
    r"|(?<=\|\s)(?:memo|why|who|kind|chart):[^|]*|who:[^|]*(?=\|)"
    r"|(?:memo|comment|reason):(?:(?!\.\s|\s[-*•]\s).)*"
    r"|(?:was|originally) scheduled(?= (?:for|from)\b))"
)
_WHOLE_NAME_PATTERNS = {
    TEMPLATE: _labelled_value_patterns("plan|template", "template used was"),
    STUDY: _labelled_value_patterns("project|study", "titled|in"),
    STATUS: _labelled_value_patterns("state|status", "status is|status of"),
}
# Fallback patterns for likely names that are not in the vocabulary.
_UNKNOWN_NAME_PATTERNS = {
    TEMPLATE: [
        _pattern(r"\b(?:plan|template): (?P<name>\w[\w\s-]*)"),
        _pattern(r"\b(?P<name>(?:day|week|month|year) \d+)\b"),
        re.compile(
            rf"(?<!\w )(?P<name>{_CAPITALISED}( {_CAPITALISED}){{1,5}}) (in|for|under) \0"
        ),
    ],
    STUDY: [
        _pattern(r"\b(?:project|study): (?P<name>\w[\w\s-]*)"),
        _pattern(
            rf"(?:\b(?:in|for|under|of) (?:the )?|\()"
            rf"(?P<name>(?:(?!(?:{_STOP_WORDS})\b)[\w'’-]+ ){{1,6}}(?:{_STUDY_NOUNS}))\b"
        ),
    ],
    STATUS: [_pattern(r"\b(?:state|status): (?!unknown|not\b)(?P<name>\w[\w\s-]*)")],
}
_TIME_PATTERNS = {_pattern(rf"\b{regex}"): fmt for regex, fmt in _TIME_FORMATS.items()}

_NOT = r"(?:\b(?:not|cannot|never|no longer|yet to)|n['’]t)"
_SENTENCE_END = _pattern(r"[.!?][^\w\0]*\s|[;|\n]|\s[-*•]\s")
# The scope of a negation extends to the end of its clause, regardless of length.
_CLAUSE_END = _pattern(
    r"[,)]|[^\w\s'’*-]\s*+(?=\w)|\b(?:but|and|then|except|than|besides|apart|aside|beyond|however"
    r"|although|though|whereas|while|because|since|until|before|after|during|only|just)\b"
)
_NO = r"\b(?:no|none|nothing|neither|without|unable|lack(?:s|ed)?|(?:false|untrue) that)\b"
# Words that can follow a negation without denying that a visit exists.
_DENIAL_EXCEPTIONS = (
    "particular|show|only|just|doubt|fewer|less|miss|problem|issue|comment|reason"
)
_DENIAL = _pattern(rf"(?:{_NOT}\b|{_NO})(?! (?:{_DENIAL_EXCEPTIONS}))")
_DENIAL_AFTER = _pattern(
    rf"{_NOT}(?: (?:been|be|ever|yet|\w+ly))* (?:booked|scheduled|made|happen(?:ed)?|occur(?:red)?"
    r"|t(?:ake|aken|ook) place|exist(?:ed)?|found|located|listed|present|appear|recorded"
    r"|on (?:file|record)|(?:in|among) (?:the|their|our|any) (?:records?|system|data))\b(?!\s*:)"
)
_ABSENCE = _pattern(
    rf"[\s)]*(?:(?:visit|appointment|{_VISIT_NOUNS})\s*)?(?::|is|are|was|were)"
    r" (?:none|absent|missing|non-?existent)(?: from\b|\W*$)"
)
_NEGATION = _pattern(rf"{_NOT}(?: (?:been|be|yet|ever|marked|as|\w+ly))*\W*$")
_COUNT_BEFORE = _pattern(
    rf"(?<![\w:./#]){_NUMBER}(?: (?:separate|different|distinct|more|further))?"
    rf"(?:(?:(?<=couple)|(?<=pair)| (?:{_VISIT_NOUNS})) of(?: type)?|\s*[x×]?)[\s*]*$"
)
_COUNT_AFTER = _pattern(
    rf"(?<!\w)(?:[x×]\s*{_NUMBER}|{_NUMBER} times|(twice|thrice))\b"
)
_LIST_SEPARATOR = _pattern(
    rf"(?:\W|\b(?:and|or|nor|an?|visit|{_VISIT_NOUNS}|{_NUMBER})\b)*+"
)


class _NameMention(NamedTuple):
    start: int
    stop: int
    field: str
    meaning: str | int


@dataclass
class _Statement:
    """Visit templates listed together, with their counts and shared field values."""

    templates: list[list] = field(default_factory=list)
    fields: dict = field(default_factory=dict)
    is_denied: bool = False
    n: int = 1

    def takes(self, other: _Statement) -> bool:
        is_compatible = all(
            self.fields.get(f, v) == v or f == MINUTE for f, v in other.fields.items()
        )
        return is_compatible and not (self.templates and other.templates)


def extract_line_claims(
    text: str,
    words: Sequence[str],
    gaps: Sequence[str],
    mentions: Sequence[dict] | None,
) -> list[dict]:
    """Extract appointment claims from one line of an answer.

    ``words`` and ``gaps`` are the tokens and separators of the lower-cased text. Offsets and
    lengths in ``mentions`` are measured in words.
    """
    line = _ParsedLine(text, words, gaps, mentions or ())
    merged: list[_Statement] = []
    for statement in _parse_statements(line.rest, sorted(line.names)):
        if merged and merged[-1].takes(statement):
            merged[-1].templates += statement.templates
            merged[-1].fields = statement.fields | merged[-1].fields
            merged[-1].is_denied |= statement.is_denied
        else:
            merged.append(statement)

    # A statement without a template still claims a visit, unless the line is a heading or summary.
    is_bullet = bool(re.match(r"\s*([-*•]|\d+[.)])\s", text))
    if is_bullet and words and not line.names and not _DENIAL.search(line.rest):
        merged.append(_Statement())
    is_heading = line.rest.rstrip("*\r\t ").endswith(":")
    is_summary = not is_bullet and re.search(_VISIT_NOUNS, line.rest.lower())
    default_templates = (
        [] if is_heading or is_summary else [["" if line.is_record else _UNKNOWN, 1]]
    )
    return [
        {**stmt.fields, TEMPLATE: template, "n": n}
        for stmt in merged
        if not stmt.is_denied
        and (is_bullet or stmt.templates or stmt.fields.keys() - {MINUTE})
        for template, n in stmt.templates or default_templates
        if n
    ]


class _ParsedLine:
    """A line's mentions (``names``) and its text with those and ignored spans masked (``rest``)."""

    def __init__(
        self,
        text: str,
        words: Sequence[str],
        gaps: Sequence[str],
        mentions: Sequence[dict],
    ):
        segments = [*chain.from_iterable(zip(gaps, words)), gaps[-1]]
        offsets = list(accumulate(map(len, segments)))
        self._words = words
        self._starts = offsets[:-1:2]
        self._stops = offsets[1::2]
        self._text = text if len(text) == offsets[-1] else "".join(segments)
        self._unread, self.names = list(self._text), []

        for ignored in _IGNORED_TEXT.finditer(self._text):
            self._unread[ignored.start() : ignored.end()] = "\0" * len(ignored[0])
        self._find(_WHOLE_NAME_PATTERNS)
        self.is_record = "\0" in self._unread or bool(re.match(r"\W*[a-z]+: ", text))
        for pattern, fmt in _TIME_PATTERNS.items():
            for match in pattern.finditer(self.rest):
                with suppress(ValueError):
                    since_epoch = datetime.strptime(match[0], fmt) - datetime(
                        1970, 1, 1
                    )
                    self._take(
                        *match.span(), MINUTE, since_epoch // timedelta(minutes=1)
                    )
        self._take_known(mentions)
        self._find(_UNKNOWN_NAME_PATTERNS)

    @property
    def rest(self) -> str:
        return "".join(self._unread)

    def _find(self, patterns: dict[str, list[re.Pattern]]) -> None:
        for field_name, pattern in (
            (name, regex) for name in patterns for regex in patterns[name]
        ):
            for match in pattern.finditer(self.rest):
                self._take(*match.span("name"), field_name)

    def _take(
        self, start: int, stop: int, field_name: str, value: int | None = None
    ) -> None:
        if "\0" not in self._unread[start:stop]:
            words = self._words[
                bisect_left(self._starts, start) : bisect_left(self._starts, stop)
            ]
            if value is None:
                value = CANONICAL_NAMES.get(
                    (field_name, " ".join(words)), " ".join(words)
                )
            self.names.append(_NameMention(start, stop, field_name, value))
            self._unread[start:stop] = "\0" * (stop - start)

    def _take_known(self, mentions: Sequence[dict]) -> None:
        """Record vocabulary mentions, skipping any contained in a longer name.

        A mention is marked unknown if adjacent capitalised words suggest a longer name.
        """
        first_idx = len(self.names)
        for mention in sorted(
            mentions, key=lambda m: (m["start"], -m["length"], m["field"])
        ):
            start = mention["start"]
            length = mention["length"]
            if self._words[max(0, start - 1) : start + length] != [
                "never",
                "scheduled",
            ]:
                self._take(
                    self._starts[start],
                    self._stops[start + length - 1],
                    mention["field"],
                )
        masked_text = self.rest
        if masked_text.isupper():
            return
        for i, name in enumerate(self.names[first_idx:], first_idx):
            before = re.search(
                rf"\w {_CAPITALISED} $",
                masked_text[max(0, name.start - 40) : name.start],
            )
            after = re.match(
                rf" {_CAPITALISED}", masked_text[name.stop : name.stop + 40]
            )
            if name.field != STATUS and name.meaning and (before or after):
                self.names[i] = name._replace(meaning=_UNKNOWN)


def _parse_statements(
    masked_text: str, mentions: Sequence[_NameMention]
) -> Iterator[_Statement]:
    """Yield the statements in each sentence.

    A mention attaches to the preceding templates unless they already have a value for its field.
    """
    ends = [match.end() for match in _SENTENCE_END.finditer(masked_text)]
    start = 0
    n_consumed = 0
    for end in [*ends, len(masked_text)]:
        sentence_mentions = mentions[n_consumed : bisect_left(mentions, (end,))]
        statements, previous = [_Statement()], _NameMention(start, start, "", "")
        for mention, stop in zip(
            sentence_mentions, [*(m.start for m in sentence_mentions[1:]), end]
        ):
            _add_mention(
                statements,
                mention,
                previous,
                masked_text[previous.stop : mention.start],
                masked_text[mention.stop : stop],
            )
            previous = mention
        if not sentence_mentions and re.match(
            r"\W*(it|this)\b", masked_text[start:end], re.IGNORECASE
        ):
            yield from [_Statement(is_denied=True)] * bool(
                _DENIAL_AFTER.search(masked_text[start:end])
            )
        yield from (
            stmt
            for stmt in statements
            if stmt.templates or stmt.fields and not stmt.is_denied
        )
        start = end
        n_consumed = n_consumed + len(sentence_mentions)


def _add_mention(
    statements: list[_Statement],
    mention: _NameMention,
    previous: _NameMention,
    before: str,
    after: str,
) -> None:
    clause = _CLAUSE_END.split(before)[-1]
    current = statements[-1]
    field_name = (
        OTHER_THAN
        if mention.field == STATUS and _NEGATION.search(clause)
        else mention.field
    )
    continues_list = (
        field_name == previous.field == TEMPLATE and _LIST_SEPARATOR.fullmatch(before)
    )
    if (
        field_name == previous.field == TEMPLATE
        and not previous.meaning
        and "and" not in before.lower()
    ):
        current.templates.pop()
    elif (
        field_name == previous.field == STATUS
        and "(" in before
        or field_name == MINUTE in current.fields
    ):
        return
    elif (
        field_name in current.fields
        or field_name == TEMPLATE
        and current.templates
        and not continues_list
    ):
        statements.append(current := _Statement())

    if not current.templates and field_name != OTHER_THAN:
        current.is_denied |= bool(_DENIAL.search(clause))
    current.is_denied |= bool(_DENIAL_AFTER.search(after) or _ABSENCE.match(after))
    current.n = _parse_count(_COUNT_BEFORE.search(before), current.n)
    if field_name == TEMPLATE:
        current.templates.append([mention.meaning, current.n])
        current.n = 1
    else:
        current.fields[field_name] = mention.meaning
    if current.templates:
        current.templates[-1][1] = _parse_count(
            _COUNT_AFTER.search(after), current.templates[-1][1]
        )


def _parse_count(match: re.Match | None, default: int) -> int:
    if not match:
        return default
    parts = re.split(r"[\s-]", match[match.lastindex].lower())
    return sum(
        int(part) if part.isdecimal() else _NUMBER_WORDS.get(part, 1) for part in parts
    )
