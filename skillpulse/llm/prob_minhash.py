"""Weighted word shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skillpulse.llm.arrays import slice_by_size, concat_ranges, splitmix64

_CHUNK_BYTES = 1 << 20
# The odd number nearest to 2 ** 64 divided by the golden ratio.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def shingle(texts: pa.Array, width: int) -> Iterator[Shingles]:
    """Yield each text's hashed shingles of `width` lowercased words. A shorter text produces a single shingle."""
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
        words = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pc.utf8_lower(texts[chunk]))
        )
        encoded = words.flatten().dictionary_encode()
        word_counts = words.value_lengths().to_numpy().astype(np.int64)
        vocab_hashes = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )

        starts = np.cumsum(word_counts + width) - word_counts - width
        padded_hashes = np.zeros(starts[-1] + word_counts[-1] + width, np.uint64)
        padded_hashes[concat_ranges(starts, word_counts)] = vocab_hashes[
            encoded.indices.to_numpy()
        ]
        hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * _SPLITMIX_INCREMENT
                + padded_hashes[offset : offset + len(hashes)]
            )
        for start, count in zip(starts.tolist(), word_counts.tolist()):
            yield Shingles(
                *np.unique(
                    hashes[start : start + max(count - width + 1, 1)],
                    return_counts=True,
                )
            )


def compute_signature(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature: the hash of the first shingle to arrive at each of `size` registers.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate. Each arrival is assigned
    to a random register, so two texts match in a register with probability equal to their probability Jaccard
    similarity. Sampling stops for a shingle once its arrival time exceeds every register's minimum, so a long text
    needs about one draw per shingle.
    """
    min_times = np.full(size, np.inf)
    signature = np.zeros(size, np.uint64)
    hashes, rates = shingles
    last_times = np.zeros(len(hashes))
    draw_offset = 0
    target_draws = size * (1 + math.log(size))
    while len(hashes):
        batch_size = math.ceil(target_draws / len(hashes))
        random_bits = splitmix64(
            np.arange(draw_offset, draw_offset + batch_size, dtype=np.uint64)[:, None]
            * _SPLITMIX_INCREMENT
            + hashes
        )
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        registers = (random_bits.view(np.int64) & 0xFFFFFF) * size >> 24
        arrival_times = last_times - np.log(uniform).cumsum(axis=0) / rates

        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(arrival_times == min_times[registers])
        signature[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        active_indices = np.flatnonzero(arrival_times[-1] < min_times.max())
        hashes = hashes[active_indices]
        rates = rates[active_indices]
        last_times = arrival_times[-1][active_indices]
        draw_offset = draw_offset + batch_size
        target_draws = 3 * size
    return signature


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit LSH key per signature and band. Salting keeps the keys of different bands independent."""
    salts = splitmix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    return (
        splitmix64(signatures ^ salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). It equals the
    standard Jaccard similarity when no shingle repeats. After sorting by x / y, the maximum is the y term up to i
    and the x term after it, so two cumulative sums give every denominator.
    """
    right_indices = np.searchsorted(right.hashes, left.hashes).clip(
        max=len(right.hashes) - 1
    )
    is_shared = right.hashes[right_indices] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - x.cumsum()
    y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
