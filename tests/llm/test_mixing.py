from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillpulse.llm.mixing import mix_sources, word_count
from skillpulse.llm.quota_flow import allocate_capped_targets, route_tokens
from tests.llm.corpus import documents, kept_clashing_columns, with_conflicting_columns

PATTERNS = st.sampled_from([("a",), ("b",), ("a", "b"), ("b", None), ("a", None), ()])


def test_redistributes_excess_from_capped_sources():
    targets = allocate_capped_targets(
        {"a": 3, "b": 1, "c": 2, "d": 0}, {"a": 10, "b": 1000, "c": 50, "d": 70}, 120
    )
    assert targets == {"a": 10, "b": 60, "c": 50, "d": 0}


@settings(deadline=None)
@given(
    st.dictionaries(PATTERNS, st.integers(0, 2), max_size=4),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_routing_is_min_cost_max_flow(sizes, quota_values):
    quotas = dict(zip(("a", "b", None), quota_values))

    def score_routing(allocations: tuple) -> tuple | None:
        routed = Counter()
        for pattern, allocation in zip(sizes, allocations):
            routed.update(dict(zip(pattern, allocation)))
        repeats = [
            sum(allocation) - size
            for allocation, size in zip(allocations, sizes.values())
        ]
        is_feasible = routed <= Counter(quotas) and all(
            extra <= size for extra, size in zip(repeats, sizes.values())
        )
        return (
            (-routed.total(), sum(max(extra, 0) for extra in repeats))
            if is_feasible
            else None
        )

    candidates = [
        [
            allocation
            for allocation in product(range(2 * size + 1), repeat=len(pattern))
            if sum(allocation) <= 2 * size
        ]
        for pattern, size in sizes.items()
    ]
    flows = route_tokens(sizes, quotas, max_epochs=2, steps_per_epoch=4)
    best_score = min(filter(None, map(score_routing, product(*candidates))))
    assert (
        score_routing(tuple(tuple(flow.values()) for flow in flows.values()))
        == best_score
    )


def test_assigns_shared_documents_to_minimize_repetition(spark):
    memberships = [
        ["web"],
        ["web"],
        ["web"],
        ["books", "web"],
        ["web", "books", "web"],
        ["books"],
    ]
    rows = [
        (doc_id, memberships[doc_id % 6], 1 + doc_id // 6 % 19)
        for doc_id in range(1140)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, sources array<string>, tokens long"
    )

    def collect_mix(df, **options) -> list:
        mix = mix_sources(
            df,
            F.col("sources"),
            F.col("tokens"),
            lambda _: {"web": 1, "books": 1},
            **options,
        )
        return mix.docs.orderBy("doc_id").collect()

    assert [row.draws for row in collect_mix(docs, share=1)] == [
        [min(row[1])] for row in rows
    ]

    mixed = collect_mix(docs, share=1.4)
    tokens_by_source = Counter()
    for row in mixed:
        assert 1 <= len(row.draws) <= 2 and set(row.draws) <= set(row.sources)
        tokens_by_source.update(
            {source: row.tokens * row.draws.count(source) for source in row.draws}
        )
    assert all(abs(tokens - 0.7 * 11_400) <= 19 for tokens in tokens_by_source.values())
    assert (
        mixed
        == collect_mix(docs.repartition(7), share=1.4)
        != collect_mix(docs, share=1.4, seed=1)
    )


def test_handles_edge_case_rows(spark):
    def run_mix(df):
        size = word_count(F.col("text"))
        return mix_sources(
            df, F.array("source"), size, lambda names: dict.fromkeys(names, 1), share=2
        )

    rows = [
        (1, None, None, "a"),
        (2, " \t\r\n", None, "b"),
        (3, "one\x0btwo\u00a0too", None, None),
        (3, "one\x0btwo\u00a0too", None, None),
        (None, "word " * 300_000, None, "b"),
    ]
    mixed = run_mix(with_conflicting_columns(documents(spark, rows)))
    actual = mixed.docs.orderBy("doc_id").collect()
    assert [row.size for row in actual] == [300_000, 0, 0, 2, 2]
    assert [row.draws for row in actual] == [
        ["b", "b"],
        [],
        [],
        [None, None],
        [None, None],
    ]
    assert all(kept_clashing_columns(row, "size") for row in actual)
    assert mixed.sources.collect() == [
        ("a", 0, 0, 0),
        ("b", 300_000, 600_000, 600_000),
        (None, 4, 8, 8),
    ]
    assert run_mix(documents(spark, [])).docs.collect() == []
