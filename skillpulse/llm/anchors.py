"""Content-defined keys (anchors) for the sliding byte windows of a text.

A window's anchor is the minimum hash of its n-grams (a minimizer; see Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually do too, so a text splits
into a small number of window runs that can be sorted independently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skillpulse.llm.arrays import (
    pack_byte_ngrams,
    flatten_to_bytes,
    run_start_mask,
    splitmix64,
)

_SLICE_WINDOWS = 1 << 15
# The anchor never changes in periodic text, so runs are split after roughly this many windows.
_PERIODIC_RUN_WINDOWS = 256
_POSITION_MASK = np.uint64(0xFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. `sightings` counts the anchor positions selected in each run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def find_anchor_runs(texts: pa.Array, window: int, ngram_size: int) -> AnchorRuns:
    """Group each text's `window`-byte substrings into runs by anchor, using n-grams of `ngram_size` bytes."""
    data, offsets = flatten_to_bytes(texts)
    if len(data) < window:
        return AnchorRuns(*[np.zeros(0, np.int64)] * 5)
    change_points, anchors = _find_anchor_changes(data, window, ngram_size)

    starts = np.sort(
        np.concatenate([change_points, offsets[offsets < len(data)]]), kind="stable"
    )
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    num_windows = (
        np.minimum(np.append(starts[1:], len(data)), offsets[text_idx + 1] - window + 1)
        - starts
    )
    starts = starts[num_windows > 0]
    text_idx = text_idx[num_windows > 0]
    num_windows = num_windows[num_windows > 0]
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]

    starts = starts - offsets[text_idx]
    run_starts = np.flatnonzero(
        run_start_mask(text_idx)
        | run_start_mask(anchors)
        | run_start_mask(starts // _PERIODIC_RUN_WINDOWS)
    )
    occurrences = np.diff(run_starts, append=len(starts))
    return AnchorRuns(
        text_idx[run_starts],
        starts[run_starts],
        np.add.reduceat(num_windows, run_starts),
        anchors[run_starts].view(np.int64),
        occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
    change_points, positions, anchors = [], [], []
    for slice_start in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        hashes = _hash_ngrams(
            data[slice_start : slice_start + _SLICE_WINDOWS + window - 1], ngram_size
        )
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window - ngram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        anchor_idx = (minimizers[run_starts] & _POSITION_MASK).view(np.int64)
        change_points.append(slice_start + run_starts)
        positions.append(slice_start + anchor_idx)
        anchors.append(hashes[anchor_idx])
    position_changed = run_start_mask(np.concatenate(positions))
    return (
        np.concatenate(change_points)[position_changed],
        np.concatenate(anchors)[position_changed],
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = splitmix64(pack_byte_ngrams(data, min(ngram_size, 8)))
    for step in _doubling_steps(min(ngram_size, 8), ngram_size):
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[step:]
    return hashes[: len(data) - ngram_size + 1]


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from `span` to `target_span` positions by repeated doubling."""
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps
