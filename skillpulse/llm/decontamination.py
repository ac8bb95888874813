"""Benchmark contamination detection using only DataFrame functions.

For each benchmark item size, a window slides over every document one word at a time. Its SimHash is looked up in a
Hamming index of the items of that size, and each candidate is verified with the exact weighted Jaccard similarity
of the word shingles.

Nearly all windows are pruned up front. A Bloom filter identifies shingles that cannot occur in the benchmark. They
never match or contribute to the SimHash, and a window with too many of them cannot reach the threshold. The texts
are therefore scanned once and never shuffled, and each remaining window is fingerprinted only once, no matter how
many documents contain it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.rows import (
    DOCUMENT_KEY_COLS,
    IsolatedFrame,
    document_key,
    quoted_col,
)
from skillpulse.llm.simhash import HammingIndex, fingerprint
from skillpulse.runtime.scratch import Scratch, materialize
from skillpulse.runtime.session import get_shuffle_partitions

# Blocked Bloom filter: at most 2 ** 20 64-bit words regardless of benchmark size. Each shingle sets bits in one word.
_FILTER_WORD_BITS = 20
_FILTER_PROBES = 4
# Broadcast the Hamming index up to this many entries (about 40 bytes each). Larger indexes use a shuffle join.
BROADCAST_ENTRIES = 250_000

_WINDOW_KEY = ["passage", "known"]


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a window to a benchmark item.

    At the similarity threshold, the two fingerprints differ by at most 10 bits on average and fall outside the
    default Hamming radius less than 1% of the time. Exact copies are always detected.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def reaches(self, shared_count: Column) -> Column:
        return self.similarity(shared_count) >= self.threshold - 1e-9

    @staticmethod
    def similarity(shared_count: Column) -> Column:
        """Return the Jaccard similarity of a `size`-shingle item and an equal-sized window, capped at document `length`."""
        return shared_count / (F.col("size") + F.least("size", "length") - shared_count)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `leaks` array with `(similarity, item_id, start)` for each matching benchmark item, most similar first.

    `benchmark` must have `item_id` and `text`. Words are lowercased runs of letters and digits, and shingles are
    weighted by frequency. `start` is the zero-based word offset of the best match; ties go to the earliest.

    Texts and items that are null or shorter than a shingle never match. Items with identical text are all reported.
    Duplicate rows and rows with a null id each get a result. Other columns pass through, but an existing `leaks` is
    overwritten. An empty benchmark yields no matches, and an empty corpus yields no rows.
    """
    isolated = IsolatedFrame(
        docs, **document_key(id_col, text_col), text=quoted_col(text_col).cast("string")
    )
    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item"), F.col("text").cast("string")
    )
    with Scratch(docs.sparkSession) as scratch:
        item_shingles = scratch.keep(
            _explode_shingles(
                items.select("item", "text").distinct(), config.shingle_words
            )
        )
        item_sizes = item_shingles.agg(F.collect_set("length")).first()[0] or [1]
        index = _build_hamming_index(
            item_shingles, max(item_sizes), config.index, scratch
        )

        doc_shingles = _explode_shingles(
            isolated.rows.select(*DOCUMENT_KEY_COLS, "text"), config.shingle_words
        )
        starts = _find_window_starts(
            scratch.keep(_apply_bloom_filter(doc_shingles, item_shingles)),
            max(item_sizes),
        )
        passages = scratch.keep(
            starts.select("passage", "length", "ahead").dropDuplicates(["passage"])
        )
        probes = _fingerprint_windows(passages, item_sizes, config).select(
            "*", F.inline(config.index.keys(F.col("print")))
        )
        index_hits = probes.join(index, ["size", "block", "bits"])
        within_radius = index_hits.filter(
            config.index.is_within(F.col("print"), F.col("item_print"))
        )
        candidates = within_radius.select(*_WINDOW_KEY, "item", "size").distinct()

        weights = scratch.keep(
            item_shingles.groupBy("item", "shingle").agg(F.count("*").alias("weight"))
        )
        verified = scratch.keep(
            _verify_candidates(candidates, passages, weights, config)
        )
        matches = _select_best_matches(starts.join(verified, "passage")).join(
            items.select("item", "item_id"), "item"
        )
        ranked = F.sort_array(
            F.collect_set(
                F.struct((-F.col("similarity")).alias("similarity"), "item_id", "start")
            )
        )
        sorted_leaks = F.transform(
            ranked, lambda leak: leak.withField("similarity", -leak.similarity)
        )
        leaks = materialize(
            matches.groupBy(*DOCUMENT_KEY_COLS).agg(sorted_leaks.alias("leaks"))
        )
    return isolated.restore(
        isolated.rows.join(leaks, DOCUMENT_KEY_COLS, "left"),
        {"leaks": F.coalesce("leaks", F.array())},
    )


def _explode_shingles(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `text` into one row per hashed `shingle`, with its `start` offset and the shingle count as `length`."""
    key_cols = [name for name in rows.columns if name != "text"]
    tokenized = rows.select(
        *key_cols,
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    num_shingles = F.greatest(F.array_size("words") - shingle_words + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(shingle_words))
    )
    exploded = tokenized.select(
        *key_cols, num_shingles.alias("length"), ngrams.alias("runs")
    )
    exploded = exploded.select(
        *key_cols, "length", F.posexplode_outer("runs").alias("start", "run")
    )
    return exploded.dropna(subset="start").select(
        *key_cols, "length", "start", F.xxhash64("run").alias("shingle")
    )


def _build_hamming_index(
    item_shingles: DataFrame, max_item_size: int, index: HammingIndex, scratch: Scratch
) -> DataFrame:
    by_item = item_shingles.groupBy("item", F.col("length").alias("size"))
    fingerprints = scratch.keep(
        by_item.agg(
            fingerprint(F.col("shingle"), F.sum, max_item_size).alias("item_print")
        )
    )
    entries = scratch.keep(
        fingerprints.select("*", F.inline(index.entries(F.col("item_print"))))
    )
    return F.broadcast(entries) if entries.count() <= BROADCAST_ENTRIES else entries


def _apply_bloom_filter(doc_shingles: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Keep rows whose `shingle` occurs in `item_shingles`, plus a few false positives."""
    word_idx = F.shiftrightunsigned("shingle", 64 - _FILTER_WORD_BITS)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {6 * n}) & 63))"
            for n in range(_FILTER_PROBES)
        )
    )
    bloom_filter = item_shingles.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("set_bits")
    )
    might_contain = (word_idx == F.col("word")) & (
        F.col("set_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return doc_shingles.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _find_window_starts(candidate_shingles: DataFrame, max_item_size: int) -> DataFrame:
    """For each candidate shingle, collect the candidates within `max_item_size` positions as `ahead`, hashed as `passage`.

    Advancing a window to its first candidate shingle never loses a match, so no other start needs to be checked.
    """
    lookahead_window = (
        Window.partitionBy(*DOCUMENT_KEY_COLS)
        .orderBy("start")
        .rangeBetween(0, max_item_size - 1)
    )
    members = F.collect_list(F.struct(F.col("start").alias("place"), "shingle")).over(
        lookahead_window
    )
    lookahead = F.transform(
        "members",
        lambda member: member.withField("place", member.place - F.col("start")),
    )
    length = F.least("length", F.lit(max_item_size)).alias("length")
    starts = (
        candidate_shingles.distinct()
        .withColumn("members", members)
        .select(*DOCUMENT_KEY_COLS, "start", length, lookahead.alias("ahead"))
    )
    return starts.withColumn("passage", F.xxhash64("length", "ahead"))


def _fingerprint_windows(
    passages: DataFrame, item_sizes: list[int], config: OverlapConfig
) -> DataFrame:
    """Compute the SimHash (`print`) of each item-sized window that has enough candidate shingles (`known`).

    Windows expand one shingle at a time from the passage start, so all sizes share one running sum of SimHash votes.
    A few passages fan out into many windows, so repartition explicitly to stop Spark coalescing them into few tasks.
    """
    repartitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "passage"
    )
    passage_window = Window.partitionBy("passage").orderBy("place")
    cumulative_window = passage_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefixes = repartitioned.select("passage", "length", F.inline("ahead")).select(
        "passage",
        "length",
        F.row_number().over(passage_window).alias("known"),
        (F.col("place") + 1).alias("smallest"),
        F.lead("place", default=max(item_sizes)).over(passage_window).alias("largest"),
        fingerprint(
            F.col("shingle"),
            lambda votes: F.sum(votes).over(cumulative_window),
            max(item_sizes),
        ).alias("print"),
    )
    max_size = F.least("largest", F.ceil(F.col("known") / config.threshold).cast("int"))
    windows = prefixes.filter(F.col("smallest") <= max_size).withColumn(
        "size", F.explode(F.sequence("smallest", max_size))
    )
    return windows.filter(
        F.col("size").isin(item_sizes) & config.reaches(F.col("known"))
    ).select(*_WINDOW_KEY, "size", "print")


def _verify_candidates(
    candidates: DataFrame,
    passages: DataFrame,
    weights: DataFrame,
    config: OverlapConfig,
) -> DataFrame:
    """Return `passage`, `item` and exact `similarity` for the candidates that meet the threshold."""
    shingle = F.explode(F.slice("ahead.shingle", 1, F.col("known"))).alias("shingle")
    pair_cols = ["passage", "item", "size", "length"]
    shingle_counts = (
        candidates.join(passages, "passage")
        .select(*pair_cols, shingle)
        .groupBy(*pair_cols, "shingle")
        .count()
    )
    shared_count = F.sum(F.least("count", "weight")).alias("shared")
    scored = (
        shingle_counts.join(weights, ["item", "shingle"])
        .groupBy(*pair_cols)
        .agg(shared_count)
    )
    similarity = config.similarity(F.col("shared")).alias("similarity")
    return scored.filter(config.reaches(F.col("shared"))).select(
        "passage", "item", similarity
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    sort_key = F.struct("similarity", (-F.col("start")).alias("earliness"))
    best = matches.groupBy(*DOCUMENT_KEY_COLS, "item").agg(
        F.max(sort_key).alias("best")
    )
    return best.select(
        *DOCUMENT_KEY_COLS,
        "item",
        "best.similarity",
        (-F.col("best.earliness")).alias("start"),
    )
