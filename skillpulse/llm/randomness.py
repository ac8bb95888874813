"""Statistical tests of whether a token was drawn uniformly at random from its encoding's alphabet.

The three tests follow Knuth, "The Art of Computer Programming", volume 2, section 3.3.2.
"""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

from skillpulse.llm import chi_square

# Common encodings for secrets, ordered by increasing alphabet size and split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
    "mixed": (ascii_uppercase, ascii_lowercase, digits + "+/-_"),
}
_ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that contains every character of the token.

    Letter-only tokens are treated as base62, since they may be ordinary words and do not imply a small alphabet.
    """
    symbols = set(token)
    return (
        "base62"
        if token.isalpha()
        else next(name for name, chars in _ALPHABETS.items() if symbols.issubset(chars))
    )


def uniformity_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected p-value of chi-square uniformity tests by symbol and by character class."""
    counts = Counter(token)
    length = len(token)
    alphabet_size = len(_ALPHABETS[encoding])
    symbol_chi2 = (
        sum(count**2 for count in counts.values()) * alphabet_size / length - length
    )
    classes = ENCODINGS[encoding]
    class_chi2 = (
        sum(sum(map(counts.__getitem__, chars)) ** 2 / len(chars) for chars in classes)
        * alphabet_size
        / length
        - length
    )
    p_values = chi_square.survival_function(
        symbol_chi2, alphabet_size - 1
    ), chi_square.survival_function(class_chi2, len(classes) - 1)
    return min(1.0, 2 * min(p_values))


def runs(values: list[float]) -> float:
    """Return the p-value of a runs test on values above and below the alphabet's midpoint."""
    sign_changes = sum((left > 0) != (right > 0) for left, right in pairwise(values))
    num_pairs = len(values) - 1
    return chi_square.survival_function(
        max(abs(2 * sign_changes - num_pairs) - 1, 0) ** 2 / num_pairs, 1
    )


def serial_correlation_p_value(values: list[float]) -> float:
    """Return the p-value of the serial correlation between adjacent symbols. `values` must be standardized."""
    return chi_square.survival_function(
        sum(left * right for left, right in pairwise(values)) ** 2 / (len(values) - 1),
        1,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value of all three tests. A small value indicates that the token is not random.

    The runs and serial correlation tests are dependent, so they are merged with a Bonferroni correction before
    being combined with the uniformity test by Fisher's method.
    """
    alphabet = _ALPHABETS[encoding]
    mean = (len(alphabet) - 1) / 2
    stddev = math.sqrt((len(alphabet) ** 2 - 1) / 12)
    z_scores = [(alphabet.index(symbol) - mean) / stddev for symbol in token]
    product = uniformity_p_value(token, encoding) * min(
        1.0, 2 * runs(z_scores), 2 * serial_correlation_p_value(z_scores)
    )
    return chi_square.survival_function(-2 * math.log(product), 4) if product else 0.0
