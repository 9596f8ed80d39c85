"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

A web page is a sequence of words, with positive scores, and tags, with negative scores. A single
scan finds the highest-scoring span. A token's weight is the log-likelihood ratio of its kind inside
versus outside the content of labelled pages. Spark counts the token kinds, of which there are a few
hundred at most, and then tunes the scale of the tag weights to minimise errors on those pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.llm.arrays import map_texts
from visitlore.llm.frames import stage
from visitlore.llm.html_blocks import BOX, Page, parse_page
from visitlore.sources.workspace import short_lived_results

WORD = "word"
# A token's location relative to the page's content container, or ANYWHERE if there is none.
INSIDE = "inside"
OUTSIDE = "outside"
ANYWHERE = "anywhere"

# Prior weights by location: (word, grouping tag, any other tag).
_PRIOR_WEIGHTS = {
    INSIDE: (1, -0.1, -0.02),
    OUTSIDE: (0.01, -4, -1),
    ANYWHERE: (1, -4, -0.25),
}
# Strength of the prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKEN_COUNT = 50
_MIN_WEIGHT = 0.001
# Tokens are not independent, so tag weights may need rescaling. Ties go to the earliest factor.
_TAG_FACTORS = (1.0, 1.5, 0.7, 2.0, 0.5, 3.0, 4.0)

Tokens = list[tuple[tuple[str, str, bool], int]]


class TokenKind(NamedTuple):
    """The features that determine a token's weight.

    ``token`` is ``WORD`` or a tag name. ``in_links`` marks tokens in or next to a link-only block.
    """

    token: str
    place: str
    in_links: bool


@dataclass(frozen=True)
class Weights:
    """The learned weight of each ``TokenKind``. Unseen kinds fall back to their prior weight."""

    learned: Mapping[TokenKind, float] = field(default_factory=dict)

    @classmethod
    def fitted(cls, counts: Counter) -> Weights:
        """Fit weights from token counts keyed by ``(token, place, in_links, is_content)``."""
        totals = [
            sum(n for key, n in counts.items() if key[-1] == label)
            for label in (False, True)
        ]

        def estimate_weight(kind: TokenKind) -> float:
            n_boilerplate = counts[*kind, False]
            n_content = counts[*kind, True]
            likelihood_ratio = (
                (n_content + 0.5)
                / totals[True]
                / ((n_boilerplate + 0.5) / totals[False])
            )
            weighted_sum = (n_content + n_boilerplate) * math.log(
                likelihood_ratio
            ) + _PRIOR_TOKEN_COUNT * _prior_weight(*kind)
            sign = 1 if kind.token == WORD else -1
            return sign * max(
                sign * weighted_sum / (n_content + n_boilerplate + _PRIOR_TOKEN_COUNT),
                _MIN_WEIGHT,
            )

        kinds = {TokenKind(*key[:-1]) for key in counts} if all(totals) else ()
        return cls({kind: estimate_weight(kind) for kind in kinds})

    def of(self, kind: tuple[str, str, bool]) -> float:
        return self.learned.get(kind) or _prior_weight(*kind)

    def with_tags_times(self, factor: float) -> Weights:
        return Weights(
            {k: w if k.token == WORD else factor * w for k, w in self.learned.items()}
        )

    def best_blocks(self, segments: Iterable[Tokens]) -> range:
        """Return the block indices of the maximum-scoring subsequence."""
        best = find_max_subarray(
            [sum(n * self.of(kind) for kind, n in tokens) for tokens in segments]
        )
        return range(best.start // 2, best.stop // 2)

    def extract(self, html: str | None) -> str:
        """Extract the main text from a single page."""
        page = parse_page(html or "")
        blocks = (
            page.blocks[index] for index in self.best_blocks(_iter_block_tokens(page))
        )
        return "\n".join(block.text for block in blocks if not block.is_furniture)


def fit_weights(
    pages: DataFrame,
    html_column: str = "html",
    content: str | None = None,
    sample_pages: int = 20_000,
) -> Weights:
    """Fit the weights on the labelled pages in a sample of expected size ``sample_pages``.

    ``content`` names a column with the ground-truth main text, one block per line. If it is
    omitted, labels come from the pages that declare an article or main element. Each page is also
    counted with its container ignored, to learn the weights for pages that have none.

    Distinct pages are sampled by hash, so duplicates count once. Rows with a null page or label are
    dropped, and empty input returns the prior weights.
    """
    label = F.col(content) if content else F.lit(None).cast("string")
    labelled = pages.select(html_column, label).toDF("html", "content")
    labelled = labelled.dropna(subset=["html", "content"] if content else ["html"])
    page_hash = F.xxhash64("html")
    n_pages = labelled.agg(F.count_distinct(page_hash)).first()[0]
    sample = labelled.filter(
        F.pmod(page_hash, F.lit(max(1, n_pages))) < sample_pages
    ).distinct()

    with short_lived_results(pages.sparkSession):
        sample = stage(sample, "labelled-pages")
        schema = (
            "token string, place string, in_links boolean, is_content boolean, n long"
        )
        counts = (
            sample.mapInArrow(_count_tokens, schema)
            .groupBy(*TokenKind._fields, "is_content")
            .sum("n")
        )
        fitted = Weights.fitted(
            Counter({tuple(kind): n for *kind, n in counts.collect()})
        )
        partial_errors = sample.mapInArrow(
            partial(_count_misclassified_words, fitted=fitted),
            "factor double, words long",
        )
        errors_by_factor = Counter(
            dict(partial_errors.groupBy("factor").sum("words").collect())
        )
    return fitted.with_tags_times(min(_TAG_FACTORS, key=errors_by_factor.__getitem__))


def extract_main_text(html: Column | str, weights: Weights) -> Column:
    """Extract each page's main text without markup, one block per line in document order.

    Menus, adverts, forms and comments are removed even inside the selected span. Character
    references are decoded, and whitespace within a block is collapsed. Ties go to the earliest
    span. Null pages and pages without an article return an empty string, and long pages are not
    truncated. The result depends only on the HTML, so duplicate pages get the same text regardless
    of other columns. Empty input returns no rows.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(weights.extract, pages.to_pylist()), pa.string())

    return map_texts(extract_batch, html, "string")


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the range of the first maximum-sum subarray, without zero-sum ends (Kadane).

    The range is empty if no score is positive.
    """
    best = range(0)
    max_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > max_total:
            best, max_total = range(start, index + 1), total
    return best


def _prior_weight(token: str, location: str, in_links: bool) -> float:
    word_weight, box_weight, tag_weight = _PRIOR_WEIGHTS[
        OUTSIDE if in_links and location != INSIDE else location
    ]
    return (
        word_weight
        if token == WORD
        else box_weight if token.endswith(BOX) else tag_weight
    )


def _iter_block_tokens(page: Page, ignore_structure: bool = False) -> Iterator[Tokens]:
    """Yield two lists of (token kind, count) per block: its preceding tags, then its own tokens.

    Each block is a single step of the scan, so sentences are never split. Boilerplate words are not
    counted unless ``ignore_structure`` is set, which ignores the container and boilerplate markers.
    """
    container, follows_links = None if ignore_structure else page.container, False
    for index, block in enumerate(page.blocks):
        location = gap_location = ANYWHERE
        if container:
            location = INSIDE if index in container else OUTSIDE
            gap_location = location if index - 1 in container else OUTSIDE
        yield [
            ((tag, gap_location, block.is_links or follows_links), 1)
            for tag in block.before
        ]
        n_words = block.words if ignore_structure or not block.is_furniture else 0
        inner_tags = [((tag, location, block.is_links), 1) for tag in block.within]
        yield [*inner_tags, ((WORD, location, block.is_links), n_words)]
        follows_links = block.is_links


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's tokens by kind and by whether they are in the labelled content span."""
    counts = Counter()
    for _, segments, content_span in _iter_training_examples(batches):
        for step, tokens in enumerate(segments):
            for kind, n in tokens:
                counts[
                    *kind, 2 * content_span.start < step < 2 * content_span.stop
                ] += n
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, [*TokenKind._fields, "is_content", "n"])


def _count_misclassified_words(
    batches: Iterator[pa.RecordBatch], fitted: Weights
) -> Iterator[pa.RecordBatch]:
    """Count a partition's wrongly kept or dropped words for each tag scaling factor."""
    candidates = {factor: fitted.with_tags_times(factor) for factor in _TAG_FACTORS}
    errors = dict.fromkeys(candidates, 0)
    for page, segments, content_span in _iter_training_examples(batches):
        for factor, weights in candidates.items():
            misclassified = set(weights.best_blocks(segments)).symmetric_difference(
                content_span
            )
            errors[factor] += sum(page.blocks[index].words for index in misclassified)
    yield pa.record_batch({"factor": list(errors), "words": list(errors.values())})


def _iter_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Page, list[Tokens], range]]:
    """Yield each labelled page, its tokens and the span from its first to last labelled block.

    Pages with a container are yielded twice: with and without their structural markers.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = parse_page(row["html"])
        if labelled := _labelled_blocks(page, row["content"]):
            for ignore_structure in (False, True) if page.container else (True,):
                yield page, list(_iter_block_tokens(page, ignore_structure)), range(
                    labelled[0], labelled[-1] + 1
                )


def _labelled_blocks(page: Page, content: str | None) -> list[int]:
    if content is None:
        declared = page.container if page.is_declared else ()
        return [index for index in declared if not page.blocks[index].is_furniture]
    lines = {" ".join(line.split()) for line in content.split("\n")}
    return [index for index, block in enumerate(page.blocks) if block.text in lines]
