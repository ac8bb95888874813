"""Match URLs against blocklists and allowlists without joining or shuffling the corpus.

A URL has one lookup key per combination of its host or a parent domain with a path prefix. Bloom filter cascades
built over all keys in the corpus give exact membership tests, so the verdict is a single column expression.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.bloom_cascade import BloomCascade
from skillpulse.llm.rows import IsolatedFrame, quoted_col
from skillpulse.llm.urls import lower_ascii, url_host, url_path
from skillpulse.runtime.scratch import materialize


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default_verdict: str = "allow",
    error_rate: float = 1 / 64,
    rules_per_pass: int = 1_000_000,
    url_col: str = "url",
) -> DataFrame:
    """Return each row with its `host`, `path`, best matching `rule` and `verdict`.

    `rules_df` has the columns `host`, `path` (starting with `/`; null or empty matches any) and `verdict` (`allow` or
    `block`). A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, then the longer host, then `block`. Unmatched URLs get `default_verdict`. Cascades use a few
    bytes per rule and are serialized with the tasks, so lists larger than `rules_per_pass` take multiple passes.

    A null URL or one without `://` has an empty host and path and matches no rule. Rules with no host or an invalid
    verdict are ignored. Duplicate rows are each evaluated, and duplicate rules count once. Other columns pass through
    unless a result column has the same name. Empty input returns no rows.
    """
    url = quoted_col(url_col).cast("string")
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rules_df = rules_df.filter((host != "") & F.col("verdict").isin("allow", "block"))
    length_aggs = [
        F.collect_set(F.size(F.split(host, r"\."))),
        F.collect_set(F.length(path)),
    ]
    rule_count, label_counts, path_lengths = rules_df.agg(
        F.count("*"), *length_aggs
    ).first()
    rule_keys_df = rules_df.select(F.concat(host, path).alias("key"), "verdict")

    no_match = F.lit(None).cast(
        "struct<length: int, host_length: int, rule: string, verdict: string>"
    )
    isolated = IsolatedFrame(
        pages_df, host=url_host(url), path=url_path(url), best=no_match
    )
    lookup_keys = _keys(label_counts, path_lengths)
    universe_df = isolated.rows.select(F.explode(lookup_keys["rule"]).alias("key"))
    universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]

    def find_best_match(rule_batch_df: DataFrame, verdict: str) -> Column:
        member_keys_df = rule_batch_df.filter(F.col("verdict") == verdict).select("key")
        cascade = BloomCascade.build(
            member_keys_df, universe_df, universe_size, error_rate
        )
        return F.array_max(
            F.filter(lookup_keys, lambda key: cascade.contains(key.rule))
        ).withField("verdict", F.lit(verdict))

    result_df = isolated.rows
    num_passes = math.ceil(rule_count / rules_per_pass)
    for pass_index in range(num_passes):
        rule_batch_df = rule_keys_df.filter(
            F.pmod(F.hash("key"), num_passes) == pass_index
        )
        best_match = F.greatest(
            "best",
            find_best_match(rule_batch_df, "allow"),
            find_best_match(rule_batch_df, "block"),
        )
        result_df = (materialize(result_df) if pass_index else result_df).withColumn(
            "best", best_match
        )

    verdict = F.coalesce("best.verdict", F.lit(default_verdict))
    result_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": verdict,
    }
    return isolated.restore(result_df, result_cols)


def _keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build lookup keys from a row's `host` and `path`, using only the label counts and path lengths in the rules."""

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        rule = F.concat(domain, F.left("path", path_length))
        return F.struct(
            F.length(rule).alias("length"),
            F.length(domain).alias("host_length"),
            rule.alias("rule"),
        )

    valid_counts = F.filter(
        F.lit(label_counts).cast("array<int>"),
        lambda count: count <= F.size(F.split("host", r"\.")),
    )
    valid_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    return F.flatten(
        F.transform(
            valid_counts,
            lambda count: F.transform(
                valid_lengths, lambda length: build_key(count, length)
            ),
        )
    )
