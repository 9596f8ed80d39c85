"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions.

Each URL is expanded into the expressions that a rule could match. These are equi-joined to the
rules on a four-byte prefix of their SHA-256 digests, so the rule list can be as large as the crawl.
Each match is then verified against the full digest, and the longest rule takes precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name
from visitlore.llm.frames import null_to_empty, stage
from visitlore.operators.balance import join_with_skew_handling

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def with_verdict(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    id_column: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``rule``, such as ``example.org/es/``, and ``verdict``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's. The longest match wins; ties
    go to block rules, then to the lexicographically last rule. Rules with a null are ignored.

    Unmatched URLs get a null rule and the ``default`` verdict. So do URLs that are null or lack
    ``://``, whose host and path are empty. The four columns overwrite any with the same names.
    ``id_column`` is only used to mitigate skew from very common URLs, and may be non-unique or
    null. Duplicate rows are preserved, empty input returns no rows, and URLs may be of any length.
    """
    compiled_rules = stage(_compile_rules(rules, prefix_bytes), "url-rules")
    # Only distinct lengths are collected. There are few: n of them need n * n / 2 bytes of rules.
    depths, lengths = compiled_rules.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    host = _lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))
    path = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)

    # Truncate to what a rule can match, so URLs that differ only beyond that are expanded once.
    truncated_url = F.struct(
        F.substring_index(host, ".", -max(depths, default=0)).alias("host"),
        F.substring(path, 1, max(lengths, default=0)).alias("path"),
    )
    targets = stage(
        pages.select(truncated_url.alias("target")).distinct(), "url-targets"
    )
    expressions = _hash_url_expressions(targets, depths, lengths, prefix_bytes)
    # Spark would turn an equality filter into a second join key and shuffle on the full digest.
    digests_match = F.startswith("digest", "rule_digest")
    best_matches = (
        join_with_skew_handling(
            expressions, "target", {"prefix": compiled_rules}, "inner"
        )
        .filter(digests_match)
        .groupBy("target")
        .agg(
            F.max(
                F.struct(F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
            )
        )
    )

    join_key = unique_column_name(pages, "target")
    match_col = unique_column_name(pages, "winner")
    best_matches = stage(best_matches.toDF(join_key, match_col), "url-verdicts")
    joined = join_with_skew_handling(
        pages.withColumn(join_key, truncated_url), id_column, {join_key: best_matches}
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    output_cols = {
        "host": host,
        "path": path,
        "rule": F.col(match_col)["rule"],
        "verdict": verdict,
    }
    return joined.withColumns(output_cols).drop(join_key, match_col)


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = F.substring_index("rule", "/", 1)
    path = F.substring("rule", F.length(host) + 1, F.length("rule"))
    normalized_rule = F.concat(_lower_ascii(host), path)
    verdict_error = F.raise_error(F.concat(F.lit("Unknown verdict: "), "verdict"))
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    return (
        rules.dropna(subset=["rule", "verdict"])
        .select(
            normalized_rule.alias("rule"),
            verdict.alias("verdict"),
            F.size(F.split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
            _digest(normalized_rule).alias("rule_digest"),
            F.substring(_digest(normalized_rule), 1, prefix_bytes).alias("prefix"),
        )
        .distinct()
    )


def _hash_url_expressions(
    targets: DataFrame, depths: list[int], lengths: list[int], prefix_bytes: int
) -> DataFrame:
    """Hash every combination of host suffix and path prefix for each target."""
    host = F.col("target.host")
    path = F.col("target.path")
    suffixes = F.array(
        *(F.substring_index(host, ".", -depth) for depth in depths or [0])
    )
    prefixes = F.array(*(F.substring(path, 1, length) for length in lengths or [0]))
    return (
        targets.filter(host != "")
        .withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            "target", _digest(F.concat("host_suffix", "path_prefix")).alias("digest")
        )
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
