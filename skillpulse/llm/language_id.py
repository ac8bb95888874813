"""Language identification with a string kernel.

Similarity is the normalised blended-spectrum presence kernel: the number of distinct character n-grams, up to a
maximum length, that two texts share, divided by the geometric mean of their distinct n-gram counts. A one-vs-rest
kernel ridge regression is fitted per language, using Nystrom features from a small set of landmark texts.
See Popescu and Ionescu, "The Story of the Characters, the DNA and the Native Language" (2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.llm.arrays import sorted_distinct
from skillpulse.llm.rows import IsolatedFrame, quoted_col, sanitize_utf8
from skillpulse.runtime.scratch import Scratch

UNDETERMINED = "und"

# Outputs sum to about 1 for a known language. A much smaller sum, e.g. for an unknown script, lowers the score.
_MIN_EVIDENCE = 0.1
_BLOCK_TEXTS = 64
_SLICE_CHARS = 1 << 20
_HASH_RANGE = 1 << 53


def ngram_spectrum(text: str, max_n: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the whole text, lower-cased and padded with a space on each side."""
    padded = f" {text.lower()} "
    ngrams = np.zeros(0, np.uint32)
    for start in range(0, len(padded), _SLICE_CHARS):
        chars = np.frombuffer(
            padded[start : start + _SLICE_CHARS + max_n - 1].encode("utf-32-le"),
            np.uint32,
        )
        hashes = np.full(len(chars) + 1, 0x811C9DC5, np.uint32)
        hash_arrays = [ngrams]
        for offset in range(max_n):
            hashes = (hashes[:-1] ^ chars[offset:]) * np.uint32(0x9E3779B1)
            hash_arrays.append(hashes)
        ngrams = sorted_distinct(np.concatenate(hash_arrays))
    return ngrams


def build_presence_vectors(
    spectra: list[np.ndarray], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised presence vectors and the indices of their columns in the sorted `vocabulary`.

    The vectors are restricted to vocabulary entries that occur in at least one text.
    """
    sizes = np.array([len(ngrams) for ngrams in spectra])
    ngrams = np.concatenate(spectra)
    vocab_idx = np.searchsorted(vocabulary, ngrams).clip(max=len(vocabulary) - 1)
    in_vocab = vocabulary[vocab_idx] == ngrams
    row_idx = np.repeat(np.arange(len(spectra)), sizes)[in_vocab]
    vocab_idx = vocab_idx[in_vocab]
    is_used = np.zeros(len(vocabulary), bool)
    is_used[vocab_idx] = True
    matrix = np.zeros((len(spectra), is_used.sum()), np.float32)
    matrix[row_idx, is_used.cumsum()[vocab_idx] - 1] = (sizes**-0.5)[row_idx]
    return matrix, np.flatnonzero(is_used)


def compute_kernel(
    spectra: list[np.ndarray], landmarks: list[np.ndarray]
) -> np.ndarray:
    """Compute the kernel matrix between a small batch of spectra and the landmarks."""
    vocabulary = sorted_distinct(np.concatenate(spectra))
    landmark_vectors, shared_idx = build_presence_vectors(landmarks, vocabulary)
    return (
        build_presence_vectors(spectra, vocabulary[shared_idx])[0] @ landmark_vectors.T
    )


def _spectra_in_blocks(texts: pa.Array, max_n: int) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(texts), _BLOCK_TEXTS):
        yield [
            ngram_spectrum(text, max_n)
            for text in texts[start : start + _BLOCK_TEXTS].to_pylist()
        ]


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest kernel ridge classifier over `languages`.

    A text's outputs are its kernel values against the landmarks times the landmark coefficients. Since the kernel is
    a dot product of presence vectors, the product of the landmark vectors and coefficients is precomputed as
    `weights`, with one row per n-gram in the landmark `vocabulary`.
    """

    languages: tuple[str, ...]
    longest_gram: int
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        sample_size: int = 6000,
        max_landmarks: int = 384,
        longest_gram: int = 4,
        reg_param: float = 0.01,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Fit on at most `sample_size` distinct labelled texts, using at most `max_landmarks` of them as landmarks.

        Both limits are split evenly across languages, with at least one text per language. Sampling is by text hash,
        so the model depends only on texts and labels. Rows with no label or no letters are skipped; if no rows
        remain, the model has no languages.
        """
        df = train_df.select(
            sanitize_utf8(text_col).alias("text"),
            quoted_col(lang_col).cast("string").alias("lang"),
        )
        df = df.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
        df = df.withColumn("lot", F.pmod(F.xxhash64("text"), _HASH_RANGE))
        counts = dict(df.groupBy("lang").agg(F.approx_count_distinct("lot")).collect())
        languages = tuple(sorted(counts))
        if not languages:
            return cls(
                languages, longest_gram, np.zeros(0, np.uint32), np.zeros((0, 0))
            )

        with Scratch(train_df.sparkSession) as scratch:
            sample = scratch.keep(
                _sample_per_language(df, counts, max(1, sample_size // len(languages)))
            )
            is_landmark = F.col("turn") <= max(1, max_landmarks // len(languages))
            landmark_rows = sorted(
                sample.filter(is_landmark).select("lang", "turn", "text").collect()
            )
            landmark_spectra = [
                ngram_spectrum(row.text, longest_gram) for row in landmark_rows
            ]

            @F.arrow_udf("array<float>")
            def kernel_udf(texts: pa.Array) -> pa.Array:
                blocks = _spectra_in_blocks(texts, longest_gram)
                return pa.array(
                    [
                        row
                        for block in blocks
                        for row in compute_kernel(block, landmark_spectra)
                    ]
                )

            table = sample.select(
                "lang",
                "turn",
                is_landmark.alias("is_landmark"),
                kernel_udf("text").alias("row"),
            )
            table = table.toArrow().sort_by(
                [("lang", "ascending"), ("turn", "ascending")]
            )

        kernel = (
            table["row"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
        )
        targets = table["lang"].to_numpy()[:, None] == np.array(languages, object)
        coefficients = _fit_nystrom_ridge(
            kernel, kernel[table["is_landmark"].to_numpy()], targets, reg_param
        )
        vocabulary = sorted_distinct(np.concatenate(landmark_spectra))
        weights = np.zeros((len(vocabulary), len(languages)))
        for ngrams, row in zip(landmark_spectra, coefficients):
            weights[np.searchsorted(vocabulary, ngrams)] += row / np.sqrt(len(ngrams))
        return cls(languages, longest_gram, vocabulary, weights)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred` and `score`, the predicted language's fraction of the sum of positive outputs.

        Texts are never truncated. The result is `und` with score 0 if the text is null or has no letters, or if the
        model has no languages. Ties are broken by language name, and duplicate rows get the same result. Other
        columns are preserved unless they share a name with an output column. Empty input returns no rows.
        """
        text = sanitize_utf8(text_col)
        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if self.languages:
            predict = _build_predict_udf(
                self.languages, self.longest_gram, self.vocabulary, self.weights
            )
            prediction = F.when(has_letter(text), predict(text)).otherwise(prediction)
        isolated = IsolatedFrame(docs, verdict=prediction)
        return isolated.restore(
            isolated.rows,
            {"lang_pred": F.col("verdict.lang"), "score": F.col("verdict.score")},
        )


def _build_predict_udf(
    languages: tuple[str, ...],
    longest_gram: int,
    vocabulary: np.ndarray,
    weights: np.ndarray,
):
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        blocks = (
            build_presence_vectors(block, vocabulary)
            for block in _spectra_in_blocks(texts, longest_gram)
        )
        outputs = np.concatenate(
            [matrix @ weights[columns] for matrix, columns in blocks]
        )
        positive_outputs = outputs.clip(min=0)
        scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            min=_MIN_EVIDENCE
        )
        predicted_langs = pa.array(languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_langs, scores.round(9)], ["lang", "score"]
        )

    # Mark as nondeterministic so Spark does not score each text twice when the caller filters on the result.
    return predict.asNondeterministic()


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the `quota` texts with the smallest hash (`lot`) per language, pre-filtering to keep the shuffle small."""
    cutoffs = {
        lang: min(1.0, (1.5 * quota + 30) / max(count, 1)) * _HASH_RANGE
        for lang, count in counts.items()
    }
    cutoff = F.create_map(
        *(F.lit(item) for entry in cutoffs.items() for item in entry)
    )[F.col("lang")]
    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    sample = (
        df.filter(F.col("lot") <= cutoff)
        .distinct()
        .withColumn("turn", row_num)
        .filter(F.col("turn") <= quota)
    )
    return sample.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _fit_nystrom_ridge(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Fit a ridge regression on the features `kernel @ landmark_kernel ** -0.5` and return landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tol = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tol] / np.sqrt(eigenvalues[above_tol])
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + reg_param * np.eye(above_tol.sum()),
        features.T @ targets,
    )
