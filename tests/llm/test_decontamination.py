import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skillpulse.llm import decontamination
from skillpulse.llm.decontamination import find_contamination
from skillpulse.llm.simhash import HammingIndex, fingerprint
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def max_window_jaccard(doc_tokens: list[str], item_tokens: list[str]) -> float:
    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        )

    item_shingles = count_shingles(item_tokens)
    if not item_shingles & count_shingles(doc_tokens):
        return 0.0
    windows = (
        count_shingles(doc_tokens[start : start + len(item_tokens)])
        for start in range(max(len(doc_tokens) - len(item_tokens), 0) + 1)
    )
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


@pytest.mark.parametrize("most_rows", [1, 7, 64, 2**31 - 1])
def test_fingerprint_bits_match_weighted_majority(spark, most_rows):
    rng = random.Random(most_rows)
    values = [-1, 0, *(rng.getrandbits(64) - 2**63 for _ in range(6))]
    groups = [
        rng.choices(values[: 1 + n % 8], k=min(1 + n, most_rows)) for n in range(80)
    ]
    features = spark.createDataFrame(
        list(enumerate(groups)), "n long, features array<long>"
    )
    features = features.select("n", F.explode("features").alias("feature"))
    for n, actual in (
        features.groupBy("n")
        .agg(fingerprint(F.col("feature"), F.sum, most_rows))
        .collect()
    ):
        bit_counts = [sum(value >> bit & 1 for value in groups[n]) for bit in range(64)]
        assert actual % 2**64 == sum(
            1 << bit
            for bit, count in enumerate(bit_counts)
            if 2 * count > len(groups[n])
        )


def test_hamming_index_finds_all_fingerprints_within_radius(spark):
    rng, index = random.Random(1), HammingIndex()
    pairs = []
    for _ in range(500):
        value = rng.getrandbits(64)
        pairs.append(
            (
                value - 2**63,
                (value ^ sum(1 << bit for bit in rng.sample(range(64), index.radius)))
                - 2**63,
            )
        )
    left, right = F.col("left"), F.col("right")
    is_match = F.arrays_overlap(
        index.keys(left), index.entries(right)
    ) & index.is_within(left, right)
    assert (
        spark.createDataFrame(pairs, "left long, right long").filter(is_match).count()
        == 500
    )


@pytest.mark.parametrize("broadcast_entries", [0, 250_000])
def test_leaks_match_brute_force(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(broadcast_entries)
    items = [words(length, length) for length in (5, 14, 30, 31, 60, 120)] + [
        words(6, "refrain") * 8
    ]
    texts = []
    for doc_id in range(140):
        passage = list(items[doc_id % 7][rng.choice([0, 0, 1, 3, 9]) :]) or ["nothing"]
        for _ in range(rng.choice([0, 0, 1, 2])):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randint(0, 1)] = ["changed"]
        texts.append(
            words(rng.choice([0, 2, 50]), (doc_id, 0))
            + passage
            + words(rng.choice([0, 40]), (doc_id, 1))
        )
    scores = {
        (d, i): max_window_jaccard(text, item)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = find_contamination(
        docs,
        spark.createDataFrame(list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
    ).collect()
    leaks = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in actual
        for leak in row.leaks
    }
    assert leaks == pytest.approx(
        {pair: score for pair, score in scores.items() if score >= 0.8}
    )
    assert sum(score < 1 for score in leaks.values()) > 15


def test_handles_edge_case_rows(spark):
    item = generate_text(20, "item")
    items = [(2, item), (1, item), (1, item), (3, None), (4, "too short"), (None, "")]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    rows = [
        (None, f"Well: {item.upper().replace(' ', ', ')}!"),
        (1, f"{item} {item}"),
        (1, f"{item} {item}"),
        (1, "too short"),
        (2, None),
        (3, ""),
        (4, f"{generate_text(200_000, 'long')} {item}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_contamination(docs, benchmark).collect()

    def make_leaks(start: int) -> list[tuple]:
        return [(1.0, 1, start), (1.0, 2, start)]

    expected = [
        (0, make_leaks(1)),
        (1, []),
        (1, make_leaks(0)),
        (1, make_leaks(0)),
        (2, []),
        (3, []),
        (4, make_leaks(200_000)),
    ]
    assert sorted((row.doc_id or 0, row.leaks) for row in actual) == expected
    assert all(map(kept_clashing_columns, actual))


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, generate_text(9, 1))])
    benchmark = spark.createDataFrame([(1, generate_text(9, 1))], BENCHMARK_SCHEMA)
    assert find_contamination(docs, benchmark.limit(0)).first().leaks == []
    assert find_contamination(docs.limit(0), benchmark).collect() == []
