import random
import re

from tests.llm.support import write_table_dir, table, with_conflicting_columns
from visitlore.llm import jobs
from visitlore.llm.url_rules import with_verdict

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?next=/es/",
    "HTTP://WWW.Example.ORG/es/Page#/x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://É.example.org/en/1\n2",
    "http://com/de/",
    "x:/y?u=http://a.com/fr/://b",
    "http://" + "a." * 20_000 + "com/de/" + "b/" * 20_000,
]


def reference_url_verdict(url, rules, default="allow"):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule), verdict == "block", rule, verdict)
        for rule, verdict in rules
        for domain, slash, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def test_verdicts_match_brute_force(spark, sample_dir, tmp_path):
    urls = [row["url"] for row in table(sample_dir, "pages")] + EDGE_CASE_URLS
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES)
    rows = sorted(
        jobs.url_verdicts(spark, write_table_dir(pages, tmp_path, "pages")).collect()
    )
    assert [row[1:] for row in rows] == [
        reference_url_verdict(url, jobs.URL_RULES) for url in urls
    ]


def test_handles_prefix_collisions_ties_and_skewed_urls(spark, no_broadcasts):
    rng = random.Random(0)

    def generate_host_path(n_labels, path_length):
        host = ".".join(rng.choices("abcd", k=n_labels))
        return host + "/" + "".join(rng.choices("xy/", k=path_length))

    patterns = [
        generate_host_path(rng.randint(2, 3), rng.randint(0, 3)) for _ in range(300)
    ] + ["d"]
    rules = [(rule, rng.choice(["allow", "block"])) for rule in patterns]
    urls = [
        f"http://{generate_host_path(rng.randint(1, 4), 4)}" for _ in range(400)
    ] + ["x://a.b/xy"] * 200
    pages = spark.createDataFrame(
        [(i % 50 or None, url) for i, url in enumerate(urls)], PAGES
    )
    pages = with_conflicting_columns(pages, "target", "winner", "rule", "Host")
    rules_df = spark.createDataFrame([*rules, (None, "block"), ("a/", None)], RULES)
    rows = with_verdict(pages, rules_df, default="block", prefix_bytes=1).collect()
    assert sorted(row.url for row in rows) == sorted(urls)
    for row in rows:
        expected = reference_url_verdict(row.url, rules, "block")
        assert (row.host, row.path, row.rule, row.verdict) == expected
        assert row.target == row.winner == "mine"


def test_handles_empty_rules_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, "x://a/")], PAGES)
    rules = spark.createDataFrame([], RULES)
    assert with_verdict(pages, rules).select("rule", "verdict").collect() == [
        (None, "allow")
    ]
    assert with_verdict(
        pages.limit(0), spark.createDataFrame([("a/", "block")], RULES)
    ).isEmpty()
