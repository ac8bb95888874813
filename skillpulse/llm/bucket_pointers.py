"""Suffix sorting to a fixed depth by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from skillpulse.llm.arrays import pack_byte_ngrams, run_start_mask

_INITIAL_NGRAM_BYTES = 8


def compute_bucket_pointers(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each position in `data`, the suffix array index at which its bucket starts.

    For suffixes with at least `depth` bytes left in their text, pointer order matches the order of those bytes.
    Suffixes are first bucketed by their leading n-gram. Each bucket is then split by sorting on the pointers of the
    suffixes a fixed offset ahead. The updated pointers are the next level's sort keys, so each level doubles the
    sorted depth without rereading the text, and singleton buckets are never revisited.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    pointers = np.zeros(len(data), np.int64)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, current_depth: int
    ) -> None:
        # After the first level the keys are nearly sorted, so a stable sort is faster.
        order = np.argsort(
            keys, kind="stable" if current_depth > _INITIAL_NGRAM_BYTES else None
        )
        suffixes = suffixes[order]
        is_subbucket_start = run_start_mask(keys[order])
        buckets = pointers[suffixes]
        indices = np.arange(len(suffixes))
        subbucket_starts = np.maximum.accumulate(indices * is_subbucket_start)
        pointers[suffixes] = (
            buckets
            + subbucket_starts
            - np.maximum.accumulate(indices * run_start_mask(buckets))
        )

        step = min(current_depth, depth - current_depth)
        is_singleton = is_subbucket_start & np.roll(is_subbucket_start, -1)
        tied = suffixes[
            ~is_singleton & (suffix_lengths[suffixes] >= current_depth + step)
        ]
        if step and len(tied):
            refine_buckets(
                tied, pointers[tied] << 32 | pointers[tied + step], current_depth + step
            )

    ngram_size = min(_INITIAL_NGRAM_BYTES, depth)
    eligible_suffixes = np.flatnonzero(suffix_lengths >= ngram_size)
    refine_buckets(
        eligible_suffixes,
        pack_byte_ngrams(data, ngram_size)[eligible_suffixes],
        ngram_size,
    )
    return pointers
