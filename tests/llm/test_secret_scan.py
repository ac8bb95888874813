"""Tests for secret scanning. All credentials in this file are fake."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skillpulse.llm.randomness import ENCODINGS, randomness_p_value, infer_encoding
from skillpulse.llm.secret_scan import compute_fdr_cutoffs, find_secrets
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

STRUCTURED_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "/usr/local/share/applications/editor",
    "the-ten-best-recipes-of-2021-for-you",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "A1zA1zA1zA1zA1zA1zA1zA1zA1z",
    "31415926535897932384626433832",
    "-" * 40,
]


def random_token(encoding: str, length: int, rng: random.Random) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def detect_secrets(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows = (
        find_secrets(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_tokens_rarely_fail_randomness_tests(encoding):
    rng = random.Random(encoding)
    assert infer_encoding(random_token(encoding, 2000, rng)) == encoding
    p_values = [
        randomness_p_value(random_token(encoding, rng.randint(20, 80), rng), encoding)
        for _ in range(1000)
    ]
    assert sum(p_value < 0.01 for p_value in p_values) <= 25


@given(st.dictionaries(st.integers(0, 80), st.integers(1, 30), min_size=1))
def test_histogram_fdr_cutoff_matches_benjamini_hochberg(counts):
    levels = sorted(
        (level for level, count in counts.items() for _ in range(count)), reverse=True
    )
    passing_ranks = [
        rank
        for rank, level in enumerate(levels, 1)
        if 10 ** (-level / 20) <= 0.05 * rank / len(levels)
    ]
    cutoff = compute_fdr_cutoffs(
        [("family", *entry) for entry in counts.items()] + [("other", 400, 999)], 0.05
    )["family"]
    assert sum(level >= cutoff for level in levels) == max(passing_ranks, default=0)


def test_flags_random_tokens_but_not_structured_strings(spark):
    rng = random.Random(1)
    encodings = ["base62", "base64", "base32", "upper_hex"]
    tokens = [random_token(name, rng.randint(24, 64), rng) for name in encodings * 50]
    actual = detect_secrets(
        spark, [f"see {token} here" for token in STRUCTURED_STRINGS + tokens]
    )
    assert actual[: len(STRUCTURED_STRINGS)] == [[]] * len(STRUCTURED_STRINGS)
    assert (
        sum(
            spans == [("random", token)]
            for token, spans in zip(tokens, actual[len(STRUCTURED_STRINGS) :])
        )
        >= 196
    )


def test_detects_known_patterns(spark):
    digest = "0123456789abcdef" * 2
    cases = {
        f"😀 API_KEY\" :  '{digest}": [("assign", digest), ("hex", digest)],
        "passwd=1234567 Password = hunter2.x": [("assign", "hunter2.x")],
        'token=secret="longenough"': [],
        "paſſword=longenough": [],
        "AKIA00000000000 xAKIA000000000000x": [("access", "AKIA000000000000")],
        digest[1:] + " " + "f" * 32: [("hex", "f" * 32)],
        generate_text(200_000, "long")
        + " secret:at-the-end": [("assign", "at-the-end")],
        "": [],
        None: [],
    }
    assert detect_secrets(spark, list(cases)) == list(cases.values())


def test_handles_edge_case_inputs(spark):
    rows = [(None, "token=12345678"), (1, "token=12345678"), (1, "token=12345678")]
    actual = (
        find_secrets(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(doc_id, [(6, 14, "assign")]) for doc_id, _ in rows]
    assert find_secrets(documents(spark, [])).collect() == []
