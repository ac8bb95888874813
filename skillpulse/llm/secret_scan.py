"""Detect secrets using three known patterns and randomness tests on long tokens.

A long token is treated as a secret unless the tests (see `randomness`) reject it as non-random. A false discovery
means a real secret is missed, so the false discovery rate is controlled across the corpus with the Benjamini-Hochberg
procedure (1995). Test power grows with token length, so each encoding and length bucket is a separate test family.
"""

import hashlib
import math
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.randomness import randomness_p_value, infer_encoding
from skillpulse.llm.rows import quoted_col, sanitize_utf8
from skillpulse.runtime.scratch import materialize

# Listed in tiebreak order for spans with the same start. All but the last are detected by regex.
SECRET_KINDS = ("assign", "access", "hex", "random")

_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_KEY = re.compile("[0-9a-f]{32,}")
_TOKEN_CHARS = "[A-Za-z0-9+/_-]"

# P-values are rounded up to log-scale levels, this many per power of ten, to keep the histogram small at any scale.
_LEVELS_PER_DECADE = 20
_MAX_LEVEL = 20 * _LEVELS_PER_DECADE

_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
_TOKEN_TYPE = pa.struct(
    [
        *_SPAN_FIELDS,
        ("family", pa.string()),
        ("level", pa.int64()),
        ("checksum", pa.int64()),
    ]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("known", pa.list_(pa.struct([*_SPAN_FIELDS, ("kind", pa.string())]))),
        ("tokens", pa.list_(_TOKEN_TYPE)),
    ]
)
_FINDINGS_SCHEMA = """known array<struct<start: long, end: long, kind: string>>,
    tokens array<struct<start: long, end: long, family: string, level: long, checksum: long>>"""


def find_secrets(
    docs_df: DataFrame,
    false_discovery_rate: float = 0.01,
    min_token_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_assignments: bool = False,
) -> DataFrame:
    """Return one row per document with its `doc_id` and the `spans` of detected secrets.

    Spans are `(start, end, kind)` structs sorted by start, with offsets in code points and an exclusive end.
    The kinds are `assign` (a value of 8 or more characters assigned to a keyword such as password), `access` (an
    access key id), `hex` (32 or more hex digits) and `random` (a token that passes the randomness tests and is not
    contained in a span of another kind). The secret values themselves are never written anywhere.
    With `whole_assignments`, an `assign` span covers the full match, starting at the keyword, instead of just the value.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows with a null id
    each produce a result, but a duplicate token counts once in its family. Other columns are ignored. Empty input
    returns no rows.
    """
    token_pattern = re.compile(f"{_TOKEN_CHARS}{{{min_token_chars},}}")
    prefilter_pattern = f"(?i:{_KEYWORDS})|{_ACCESS_KEY.pattern}|{_HEX_KEY.pattern}|{token_pattern.pattern}"

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        findings = [
            (
                _scan_text(text.as_py(), token_pattern, whole_assignments)
                if is_candidate
                else ([], [])
            )
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    scanned_df = docs_df.select(
        quoted_col(id_col).alias("doc_id"), scan(sanitize_utf8(text_col)).alias("found")
    )
    scanned_df = materialize(scanned_df.select("doc_id", "found.*"))
    distinct_tokens_df = (
        scanned_df.select(F.inline("tokens"))
        .select("family", "level", "checksum")
        .distinct()
    )
    cutoffs = compute_fdr_cutoffs(
        distinct_tokens_df.groupBy("family", "level").count().collect(),
        false_discovery_rate,
    )
    return scanned_df.select("doc_id", _build_secret_spans(cutoffs).alias("spans"))


def compute_fdr_cutoffs(
    histogram: list[tuple[str, int, int]], false_discovery_rate: float
) -> dict[str, int]:
    """Compute each family's Benjamini-Hochberg cutoff level from `(family, level, token_count)` rows.

    Tokens at or above the cutoff are considered non-random.
    """
    counts_by_family, cutoffs = defaultdict(dict), {}
    for family, level, token_count in histogram:
        counts_by_family[family][level] = token_count
    for family, counts in counts_by_family.items():
        cutoffs[family], rank, total = _MAX_LEVEL + 1, 0, sum(counts.values())
        for level in sorted(counts, reverse=True):
            rank += counts[level]
            if (
                10 ** (-level / _LEVELS_PER_DECADE)
                <= false_discovery_rate * rank / total
            ):
                cutoffs[family] = level
    return cutoffs


def _scan_text(
    text: str, token_pattern: re.Pattern, whole_assignments: bool
) -> tuple[list[tuple], list[tuple]]:
    """Return the spans matching known patterns, and randomness scores for tokens not contained in those spans."""
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_CHARS
    )
    known_spans = [
        (*match.span(0 if whole_assignments else 2), "assign") for match in assignments
    ]
    known_spans += [(*match.span(), "access") for match in _ACCESS_KEY.finditer(text)]
    known_spans += [(*match.span(), "hex") for match in _HEX_KEY.finditer(text)]

    scored_tokens = []
    pending_spans = sorted(known_spans, reverse=True)
    covered_end = 0
    for match in token_pattern.finditer(text):
        while pending_spans and pending_spans[-1][0] <= match.start():
            covered_end = max(covered_end, pending_spans.pop()[1])
        if match.end() > covered_end:
            scored_tokens.append((*match.span(), *_score_token(match[0])))
    return known_spans, scored_tokens


def _score_token(token: str) -> tuple[str, int, int]:
    """Return a token's test family, p-value level and checksum. Lengths in a family differ by a factor below 1.42."""
    encoding = infer_encoding(token)
    level = int(
        -_LEVELS_PER_DECADE
        * math.log10(max(randomness_p_value(token, encoding), 1e-300))
    )
    checksum = int.from_bytes(hashlib.sha256(token.encode()).digest()[:8], signed=True)
    return (
        f"{encoding}/{int(2 * math.log2(len(token)))}",
        min(level, _MAX_LEVEL),
        checksum,
    )


def _build_secret_spans(cutoffs: dict[str, int]) -> Column:
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, int>")
    random_tokens = F.filter(
        "tokens", lambda token: token.level < cutoff_map[token.family]
    )
    token_spans = F.transform(
        random_tokens, lambda token: token.dropFields("family", "level", "checksum")
    )
    random_spans = F.transform(
        token_spans, lambda span: span.withField("kind", F.lit("random"))
    )

    def sort_key(span: Column) -> Column:
        return span.start * len(SECRET_KINDS) + F.array_position(
            F.lit(list(SECRET_KINDS)), span.kind
        )

    return F.array_sort(
        F.concat("known", random_spans),
        lambda left, right: F.signum(sort_key(left) - sort_key(right)).cast("int"),
    )
