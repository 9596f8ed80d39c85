"""Tests for main text extraction. All pages except those in the sample table are synthetic."""

import html
import re
import time
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import write_table_dir, generate_prose, table
from visitlore.llm import jobs
from visitlore.llm.main_text import WORD, Weights, find_max_subarray, fit_weights

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
COOKIE_NOTICE = (
    "We use cookies to give you the best of our site, and by staying you agree to that."
)
COMMENT = f"<b>reader7</b><p>{generate_prose(7, 60)}</p>"
TITLE = "The title"
LINES = [
    generate_prose(1, 50),
    "A heading",
    generate_prose(2, 70),
    "one",
    "two",
    "End.",
]
BODY = (
    f"<p>{LINES[0]}<h2>{LINES[1]}</h2>{{inset}}<p>{LINES[2]}</p>"
    f"<ul><li>{LINES[3]}<li>{LINES[4]}</ul><p>{LINES[5]}</p>"
)
PLAIN_ARTICLE = f"<h1>{TITLE}</h1>{BODY.format(inset='')}"
BODY_WITH_AD = BODY.format(
    inset=f'<div class="ad-slot"><p>{generate_prose(3, 30)}</p></div>'
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><div>{COOKIE_NOTICE}</div>
        <main><article class="post has-comments"><header><h1>{TITLE}</h1></header>{BODY_WITH_AD}
        <footer>Filed under news</footer><article>{COMMENT}</article></article>
        <section>{f"<article>{COMMENT}</article>" * 9}</section></main>
        <aside><p>{generate_prose(4, 200)}</p></aside><footer>{COOKIE_NOTICE}</footer>""",
    "named": f"""<body class="with-sidebar"><div id="cookieBar">{COOKIE_NOTICE}</div><ul>{MENU}</ul>
        <div class="layout sidebar-right"><div class="entry-content"><h1>{TITLE}</h1>{BODY_WITH_AD}
        </div><div class="sidebar"><p>{generate_prose(4, 60)}</p></div></div>
        <div id="comments"><div>{COMMENT}</div></div>""",
    "unnamed": f"""<div class="a"><div>{MENU}</div></div><div class="b">{COOKIE_NOTICE}</div>
        <div class="c">{PLAIN_ARTICLE}</div><div class="d">{f"<div>{COMMENT}</div>" * 4}</div>""",
    "unnamed comments": f"""<ul>{MENU}</ul><div><div>{PLAIN_ARTICLE}<div><h3>Voices</h3>
        {f"<div>{COMMENT}</div>" * 3}</div></div></div>""",
    "teasers": f"<div>{PLAIN_ARTICLE}</div><div>{f'<article><p>{COOKIE_NOTICE}</article>' * 3}</div>",
    "misnamed": f"""<ul>{MENU}</ul><article class="tag-social">{PLAIN_ARTICLE.replace("h1>", "h2>")}
        </article><div>{COOKIE_NOTICE}</div>""",
    "sections": f"""<ul>{MENU}</ul><div><div><h1>{TITLE}</h1></div><div><p>{LINES[0]}</div>
        <div><h2>{LINES[1]}</h2><p>{LINES[2]}</div><div>one<p>two<p>End.</div></div><p>{COOKIE_NOTICE}""",
    "tabled": f"<table><tr><td><ul>{MENU}</ul></td><td>{PLAIN_ARTICLE}</td></tr><tr><td>{COOKIE_NOTICE}</table>",
    "form": f"""<form><nav><ul>{MENU}</ul><div role="main">{PLAIN_ARTICLE}<form><label>Your mail
        <input></label><button>Join</button></form></div><div>{COOKIE_NOTICE}</div></form>""",
    "bare": f"<ul>{MENU}</ul>{PLAIN_ARTICLE}<div><div>Imprint</div></div>",
}


@pytest.fixture(scope="module", params=["learned", "guessed"])
def weights(request, spark):
    if request.param == "guessed":
        return Weights()
    return fit_weights(
        jobs.read_texts(spark, request.getfixturevalue("sample_dir"), "pages")
    )


def test_extracts_article_blocks_from_every_sample_page(spark, sample_dir):
    rows = sorted(jobs.page_texts(spark, sample_dir).collect())
    for row, page in zip(rows, table(sample_dir, "pages"), strict=True):
        text = get_expected_article(page["html"])
        assert tuple(row) == (page["page_id"], page["url"], text, len(text))


def get_expected_article(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article))
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_fitted_weights_extract_held_out_articles_without_semantic_markup(
    spark, sample_dir
):
    def strip_semantic_markup(page):
        page = re.sub(r"<(/?)(?:nav|footer|div|article)[^>]*>", r"<\1div>", page)
        return page.replace("h1>", "h2>")

    pages = [page["html"] for page in table(sample_dir, "pages")]
    training_rows = [
        (strip_semantic_markup(page), get_expected_article(page)) for page in pages[::2]
    ]
    fitted = fit_weights(
        spark.createDataFrame(training_rows, "html string, t string"), content="t"
    )
    assert all(
        (weight > 0) == (feature.token == WORD)
        for feature, weight in fitted.learned.items()
    )

    def exact_match_rate(weights):
        return fmean(
            weights.extract(strip_semantic_markup(page)) == get_expected_article(page)
            for page in pages[1::2]
        )

    assert exact_match_rate(fitted) >= 0.9 and exact_match_rate(
        fitted
    ) > exact_match_rate(Weights())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert weights.extract(LAYOUTS[layout]) == "\n".join([TITLE, *LINES])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><footer>All rights</footer>", ""),
        ("just  text", "just text"),
        (
            "<P>a &lt;b&gt; &amp;amp;&nbsp;&#x1F600;&eacute; 1 < 2",
            "a <b> &amp; 😀é 1 < 2",
        ),
        (
            "<article>un<b>broken</b> <a title='a>b'>link</a><br>\r\n on",
            "unbroken link on",
        ),
        ("<article>a<script>x = '</p>'</script><!-- <p> -->b<svg><text>no</svg>", "ab"),
        (
            "<article><p hidden>no<p>yes</p></span><div style='display: none'>no</div>",
            "yes",
        ),
        ('<article><p>same<p>same<p>cut <a href="x', "same\nsame\ncut"),
        (f"<p>&#{'9' * 5_000};", "�"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_handles_markup_edge_cases(weights, markup, text):
    assert weights.extract(markup) == text


def extract_inset_lines(weights, inset):
    """Return the lines extracted from markup inserted between two article paragraphs."""
    page = f"<main><h1>{TITLE}</h1><p>{LINES[0]}</p>{inset}<p>{LINES[2]}</p></main>"
    title, first, *inset_lines, last = weights.extract(page).split("\n")
    assert (title, first, last) == (TITLE, LINES[0], LINES[2])
    return inset_lines


@pytest.mark.parametrize(
    "inset",
    [
        '<span class="ad">Buy now</span> <ins class="adsbygoogle">Buy more</ins>',
        '<a class="share-button" href="/share">Tell a friend</a>',
        f"<cookie-banner><p>{COOKIE_NOTICE}</cookie-banner><amp-ad>Buy now</amp-ad>",
        '<div aria-label="Advertisement">Buy now</div>',
        f"<section><h2>3 Comments</h2><div>{COMMENT}</div></section>",
        '<div id="related-posts"><h3>Related posts</h3>Another story</div>',
    ],
    ids=lambda inset: inset[:24],
)
def test_removes_boilerplate_inside_article(weights, inset):
    assert extract_inset_lines(weights, inset) == []


@pytest.mark.parametrize(
    ("inset", "lines"),
    [
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<section id="side-effects"><h2>Side effects</h2>Few</section>',
            ["Side effects", "Few"],
        ),
        ('<section aria-label="Social history">Long</section>', ["Long"]),
        ('<p>See <a class="related" href="/">this</a> too</p>', ["See this too"]),
        ('<pre><span class="comment"># set up</span></pre>', ["# set up"]),
        ('<p class="notice">Unclosed<div>Kept</div><h2>Next</h2>', ["Kept", "Next"]),
        ('<table><tr><td class="ad">Unclosed<td>Kept</table>', ["Kept"]),
        ('<span class="share">Unclosed<p>Kept</p>', ["Kept"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_keeps_text_that_resembles_or_follows_boilerplate(weights, inset, lines):
    assert extract_inset_lines(weights, inset) == lines


@pytest.mark.parametrize(
    "piece", ["<div>a ", "<a b='", "<!--", "</x>", "<script ", "<", "&#1"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.perf_counter()
    Weights().extract(piece * 100_000)
    assert time.perf_counter() - start_time < 20


def test_long_article_is_not_truncated(weights):
    lines = [generate_prose(n % 50, 30) for n in range(10_000)]
    assert weights.extract("<article><p>" + "<p>".join(lines)).split("\n") == lines


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;#a1", "<p>", "</p>", "<article>", "<h1>", "<nav>"])
    )
)
def test_output_lines_are_non_empty_and_whitespace_normalized(fragments):
    text = Weights().extract("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    spans = [
        range(start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    expected = max(
        spans, key=lambda span: (sum(scores[i] for i in span), -span.stop, span.start)
    )
    assert find_max_subarray(scores) == expected


def test_fit_weights_ignores_duplicates_and_nulls(spark):
    pages = [(page,) for page in LAYOUTS.values()]
    baseline_weights, weights_with_duplicates = (
        fit_weights(spark.createDataFrame(rows, "html string"), sample_pages=10)
        for rows in (pages, [*pages, *pages[:1] * 500, (None,)])
    )
    assert baseline_weights == weights_with_duplicates != Weights()


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert jobs.page_texts(spark, write_table_dir(pages, tmp_path, "pages")).isEmpty()
