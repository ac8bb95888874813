import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skillpulse.llm import suffix_dedup
from skillpulse.llm.anchors import find_anchor_runs
from skillpulse.llm.arrays import flatten_to_bytes
from skillpulse.llm.bucket_pointers import compute_bucket_pointers
from skillpulse.llm.suffix_dedup import remove_repeats
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

BYTE_CHUNKS = st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9])
BYTE_STRINGS = st.lists(st.lists(BYTE_CHUNKS, max_size=25).map(b"".join), min_size=1)


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes, using a set of all previously seen windows."""
    seen, results = set(), []
    for text in texts:
        content, spans = (text or "").encode(), []
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(content[start : start + window])
        bounds = [0, *(bound for span in spans for bound in span), len(content)]
        results.append(
            (
                spans,
                b"".join(
                    content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                ),
            )
        )
    return results


@given(BYTE_STRINGS, st.integers(1, 45))
def test_bucket_pointers_order_suffixes_lexicographically(texts, depth):
    content, offsets = flatten_to_bytes(pa.array(texts))
    pointers = compute_bucket_pointers(content, offsets, depth)
    starts = [
        start
        for first, end in zip(offsets, offsets[1:])
        for start in range(first, end - depth + 1)
    ]
    buckets = sorted(
        {
            (pointers[start], content[start : start + depth].tobytes())
            for start in starts
        }
    )
    assert all(
        left[0] < right[0] and left[1] < right[1]
        for left, right in zip(buckets, buckets[1:])
    )


@given(BYTE_STRINGS, st.integers(1, 20), st.integers(0, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    anchors = {}
    covered = []
    for text_index, run_start, num_windows, anchor, _ in np.array(
        find_anchor_runs(pa.array(texts), window, ngram_size)
    ).T:
        for start in range(run_start, run_start + num_windows):
            covered.append((text_index, start))
            assert (
                anchors.setdefault(texts[text_index][start : start + window], anchor)
                == anchor
            )
    assert covered == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize("window, sort_bytes", [(100, 1500), (12, 1 << 18)])
def test_removed_spans_match_brute_force(
    spark, monkeypatch, session_settings, window, sort_bytes
):
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", sort_bytes)
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(window)
    passages = [generate_text(length, length) for length in (8, 15, 17, 40, 90)] + [
        "é€😀" * 20,
        "a" * 300,
        "\n",
    ]
    texts = [
        "".join(
            rng.choice([*passages, generate_text(rng.randint(1, 12), rng.random())])
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(150)
    ]
    texts += [
        None,
        generate_text(30_000, "long") + passages[4] + generate_text(300, "long"),
        "xy" * 40_000,
    ]
    actual = (
        remove_repeats(documents(spark, list(enumerate(texts))[::-1]), window)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ] == brute_force_dedup(texts, window)


def test_handles_edge_case_rows(spark):
    passage = generate_text(40, "passage")
    rows = [
        (None, passage + "!"),
        *[(5, "?" + passage)] * 2,
        (6, passage[:99]),
        (7, passage[:100]),
        (8, ""),
    ]
    actual = remove_repeats(with_conflicting_columns(documents(spark, rows))).collect()
    assert sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in actual) == [
        (0, "!"),
        (5, "?" + passage),
        (5, "?" + passage),
        (6, passage[:99]),
        (7, ""),
        (8, ""),
    ]
    assert all(map(kept_clashing_columns, actual))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
