"""Exact substring deduplication: remove long byte strings that already occur earlier in the corpus.

A window is the first `min_bytes` bytes of a suffix. A single suffix array would be many times the size of the
corpus, so suffixes are partitioned into small arrays, with identical windows always in the same array:

1. Split each text into runs of windows that share an anchor. A run whose anchor occurs only once has no duplicates.
2. Extract the bytes of the remaining runs as segments. Only the earliest copy of a segment can contain first
   occurrences, so copies are combined before the shuffle.
3. Split skewed anchors, which have too many distinct segments, by re-splitting their segments with longer anchors.
4. In each task, sort the segments' suffixes by bucket-pointer refinement and emit the earliest window per bucket.

All other windows in those runs are duplicates. Hashes only partition the work; duplicates are decided on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.anchors import find_anchor_runs
from skillpulse.llm.arrays import (
    flatten_to_bytes,
    slice_by_size,
    concat_ranges,
    run_start_mask,
)
from skillpulse.llm.bucket_pointers import compute_bucket_pointers
from skillpulse.llm.rows import (
    DOCUMENT_KEY_COLS,
    IsolatedFrame,
    bind_once,
    document_key,
    quoted_col,
    join_findings,
)
from skillpulse.runtime.scratch import Scratch, materialize
from skillpulse.runtime.shuffle_files import short_lived_shuffles

# Maximum bytes of distinct segments per anchor, and the approximate size of one suffix array.
SORT_BYTES = 1 << 18

_RUN_COLS = ["start", "windows", "anchor", "sightings"]
_RUN_SCHEMA = (
    "doc long, variant int, start long, windows long, anchor long, sightings long"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs_df: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never cross documents and are matched against the original input. Returns each row with
    `spans`, the maximal removed byte ranges (zero-based, end exclusive), and `kept`, the remaining bytes, which may
    start or end within a multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as one document
    and get the same result. Null ids sort last, and different texts with the same id are ordered by hash. Other
    columns pass through unless a result column has the same name. Empty input returns no rows.
    """
    content = F.coalesce(quoted_col(text_col).cast("string"), F.lit("")).cast("binary")
    key_cols = document_key(id_col, text_col)
    texts_df = docs_df.select(*key_cols.values(), content).toDF(
        *DOCUMENT_KEY_COLS, "content"
    )
    anchor_length = (min_bytes + 2) // 3
    with Scratch(docs_df.sparkSession) as scratch, short_lived_shuffles(
        docs_df.sparkSession
    ):
        candidates_df = _find_candidate_runs(
            texts_df, min_bytes, anchor_length, scratch
        )
        segments_df = _split_into_sortable_segments(
            _pieces(texts_df, candidates_df, min_bytes),
            min_bytes,
            anchor_length,
            scratch,
        )
        partitioned_df = segments_df.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        schema = "doc long, variant int, start long, windows long"
        first_occurrences_df = partitioned_df.mapInArrow(
            partial(_find_first_occurrences, window=min_bytes), schema
        )
        spans_df = materialize(
            _find_repeated_spans(
                candidates_df.select(*DOCUMENT_KEY_COLS, F.inline("runs")),
                first_occurrences_df,
                min_bytes,
            )
        )

    isolated = IsolatedFrame(docs_df, **key_cols)
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    annotated_df = isolated.restore(
        join_findings(isolated.rows, spans_df), {"spans": spans_or_empty}
    )
    return annotated_df.withColumn(
        "kept",
        bind_once(content, lambda doc_bytes: _remove_spans(doc_bytes, F.col("spans"))),
    )


def _split_into_runs(
    rows: DataFrame, window: int, anchor_length: int, *passthrough_cols: str
) -> DataFrame:
    """Split each row's `content` into anchor runs, with start offsets relative to that content."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["content"]).to_numpy(), 8 * SORT_BYTES
            ):
                row_indices, *run_arrays = find_anchor_runs(
                    batch["content"][chunk], window, anchor_length
                )
                doc, variant, *passthrough_arrays = (
                    batch[chunk]
                    .select([*DOCUMENT_KEY_COLS, *passthrough_cols])
                    .take(row_indices)
                    .columns
                )
                yield pa.record_batch(
                    [doc, variant, *run_arrays, *passthrough_arrays],
                    [*DOCUMENT_KEY_COLS, *_RUN_COLS, *passthrough_cols],
                )

    return rows.mapInArrow(
        split_batches,
        ", ".join(
            [
                _RUN_SCHEMA,
                *(f"{name} {dict(rows.dtypes)[name]}" for name in passthrough_cols),
            ]
        ),
    )


def _find_candidate_runs(
    texts_df: DataFrame, window: int, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Return each document's `runs` whose anchor occurs more than once in the corpus."""
    with Scratch(texts_df.sparkSession) as local_scratch:
        runs_df = local_scratch.keep(_split_into_runs(texts_df, window, anchor_length))
        anchor_counts_df = runs_df.groupBy("anchor").agg(
            F.sum("sightings").alias("times")
        )
        candidates_df = runs_df.join(
            local_scratch.keep(anchor_counts_df.filter("times > 1").select("anchor")),
            "anchor",
            "left_semi",
        )
        return scratch.keep(
            candidates_df.groupBy(*DOCUMENT_KEY_COLS).agg(
                F.collect_set(F.struct(*_RUN_COLS)).alias("runs")
            )
        )


def _run_substring(content: Column, run: Column, window: int) -> Column:
    return F.substring(content, run.start + 1, run.windows + window - 1)


def _pieces(texts_df: DataFrame, candidates_df: DataFrame, window: int) -> DataFrame:
    """Return one segment row per candidate run, with the bytes covered by its windows as `content`."""

    def add_run_content(doc_bytes: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "content", _run_substring(doc_bytes, run, window)
            ),
        )

    return join_findings(texts_df, candidates_df, "inner").select(
        *DOCUMENT_KEY_COLS, F.inline(bind_once(F.col("content"), add_run_content))
    )


def _split_into_sortable_segments(
    segments_df: DataFrame, window: int, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate segments, keeping the earliest copy, and split them until no anchor exceeds `SORT_BYTES`.

    The loop terminates because an anchor as long as a window identifies a single string.
    """
    sortable_dfs = []
    while True:
        earliest = F.min(F.struct(*DOCUMENT_KEY_COLS, "start", "sightings")).alias(
            "earliest"
        )
        aggregated_df = segments_df.groupBy("anchor", "content").agg(earliest)
        deduped_df = scratch.keep(
            aggregated_df.select("anchor", "content", "earliest.*")
        )
        anchor_sizes_df = deduped_df.groupBy("anchor").agg(
            F.sum(F.length("content")).alias("size")
        )
        skewed_anchors_df = scratch.keep(
            anchor_sizes_df.filter(F.col("size") > SORT_BYTES)
        )
        if anchor_length == window or skewed_anchors_df.isEmpty():
            return reduce(DataFrame.unionByName, sortable_dfs, deduped_df)
        sortable_dfs.append(deduped_df.join(skewed_anchors_df, "anchor", "left_anti"))

        anchor_length = window - (window - anchor_length) // 5
        skewed_segments_df = deduped_df.join(
            skewed_anchors_df, "anchor", "left_semi"
        ).withColumnRenamed("start", "origin")
        content = _run_substring(F.col("content"), F.struct("start", "windows"), window)
        subsegment_cols = {
            "start": F.col("origin") + F.col("start"),
            "content": content,
        }
        segments_df = _split_into_runs(
            skewed_segments_df, window, anchor_length, "origin", "content"
        ).withColumns(subsegment_cols)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that have no earlier occurrence. Input segments must be sorted by anchor."""
    for segments in _rebatch_by_anchor(batches):
        group_starts = np.flatnonzero(run_start_mask(segments["anchor"].to_numpy()))
        anchor_counts = np.add.reduceat(segments["sightings"].to_numpy(), group_starts)
        is_unique = np.repeat(
            anchor_counts == 1, np.diff(group_starts, append=len(segments))
        )
        unique_segments = segments.filter(is_unique)
        candidates = segments.filter(~is_unique)
        window_counts = (
            pc.binary_length(unique_segments["content"]).to_numpy().astype(np.int64)
            - window
            + 1
        )
        yield unique_segments.select([*DOCUMENT_KEY_COLS, "start"]).append_column(
            "windows", pa.array(window_counts)
        )

        bounds = np.append(
            np.flatnonzero(run_start_mask(candidates["anchor"].to_numpy())),
            len(candidates),
        )
        anchor_sizes = np.add.reduceat(
            pc.binary_length(candidates["content"]).to_numpy(), bounds[:-1]
        )
        for chunk in slice_by_size(anchor_sizes, SORT_BYTES // 4):
            yield _earliest_per_bucket(
                candidates[bounds[chunk.start] : bounds[chunk.stop]], window
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all segments with the same anchor are in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def _earliest_per_bucket(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLS, "start")]
    )
    content, offsets = flatten_to_bytes(segments["content"])
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    buckets = compute_bucket_pointers(content, offsets, window)[suffixes]
    earliest = np.full(len(content), len(content))
    np.minimum.at(earliest, buckets, suffixes)
    first_positions = suffixes[earliest[buckets] == suffixes]

    segment_indices = np.searchsorted(offsets, first_positions, side="right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(segment_indices)
        | run_start_mask(first_positions - np.arange(len(first_positions)))
    )
    doc_offsets = (segments["start"].to_numpy() - offsets[:-1])[
        segment_indices[run_starts]
    ] + first_positions[run_starts]
    doc_keys = (
        segments.select(DOCUMENT_KEY_COLS).take(segment_indices[run_starts]).columns
    )
    return pa.record_batch(
        [*doc_keys, doc_offsets, np.diff(run_starts, append=len(first_positions))],
        [*DOCUMENT_KEY_COLS, "start", "windows"],
    )


def _find_repeated_spans(
    candidates_df: DataFrame, first_occurrences_df: DataFrame, window: int
) -> DataFrame:
    """Return each document's `spans` covered by candidate windows that are not first occurrences."""

    def to_boundary_events(runs_df: DataFrame, sign: int) -> DataFrame:
        endpoints = F.stack(
            F.lit(2),
            "start",
            F.lit(sign),
            F.col("start") + F.col("windows"),
            F.lit(-sign),
        )
        return runs_df.select(*DOCUMENT_KEY_COLS, endpoints.alias("place", "change"))

    events_df = to_boundary_events(candidates_df, 1).union(
        to_boundary_events(first_occurrences_df, -1)
    )
    net_changes_df = events_df.groupBy(*DOCUMENT_KEY_COLS, "place").agg(
        F.sum("change").alias("change")
    )
    offset = F.col("place")
    is_start = F.col("change") > 0
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLS).orderBy("place")
    gap = F.when(is_start, offset - F.lag(offset).over(window_spec)).otherwise(
        F.lead(offset).over(window_spec) - offset
    )
    boundaries_df = (
        net_changes_df.filter("change != 0")
        .withColumn("gap", gap)
        .filter(F.col("gap").isNull() | (F.col("gap") >= window))
    )
    starts = F.sort_array(F.collect_list(F.when(is_start, offset)))
    ends = F.sort_array(F.collect_list(F.when(~is_start, offset + window - 1)))
    return boundaries_df.groupBy(*DOCUMENT_KEY_COLS).agg(
        F.arrays_zip(starts, ends).cast(_SPANS_TYPE).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(content)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")
