"""Statistical tests for whether a token was randomly generated.

Each test returns a p-value under the null hypothesis that the symbols were drawn independently and
uniformly from the token's alphabet. Words, paths and identifiers get small p-values.
"""

import math
import sys
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Common key alphabets, smallest first. Hex and base 36 have lowercase and uppercase variants.
ALPHABETS = (
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", "234567" + ascii_uppercase),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "+/" + digits + ascii_uppercase + ascii_lowercase),
    ("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase),
)

_LEVELS_PER_DECADE = 20
_MAX_LEVEL = 20 * _LEVELS_PER_DECADE


def infer_encoding(token: str) -> tuple[str, str] | None:
    """Return the name and symbols of the smallest alphabet that covers ``token``, if any."""
    chars = set(token)
    return next(
        (encoding for encoding in ALPHABETS if chars.issubset(encoding[1])), None
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-squared variable exceeds ``statistic``."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    tail = math.erfc(math.sqrt(half)) if dof % 2 else 0.0
    for power in (dof / 2 - step for step in range(1, dof // 2 + 1)):
        tail += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
    return min(tail, 1.0)


def _two_tailed_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity_test(values: np.ndarray, cells: np.ndarray) -> float:
    """Run Pearson's chi-squared test, counting symbol index v in cell ``cells[v]``."""
    expected = np.bincount(cells) * (len(values) / len(cells))
    observed = np.bincount(cells[values], minlength=len(expected))
    return chi_squared_tail(
        ((observed - expected) ** 2 / expected).sum(), len(expected) - 1
    )


def runs_test(values: np.ndarray, alphabet_size: int) -> float:
    """Test runs in the lower and upper halves of the alphabet.

    Under the null hypothesis, each step ends a run with probability 0.5.
    """
    in_upper_half = values >= alphabet_size // 2
    steps = len(values) - 1
    return _two_tailed_p_value(
        (2 * np.count_nonzero(in_upper_half[1:] != in_upper_half[:-1]) - steps)
        / math.sqrt(steps)
    )


def serial_correlation_test(values: np.ndarray, alphabet_size: int) -> float:
    """Test for lag-1 autocorrelation between symbols."""
    z_scores = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return _two_tailed_p_value(
        z_scores[1:] @ z_scores[:-1] / math.sqrt(len(values) - 1)
    )


def combined_p_value(token: str, alphabet: str) -> float:
    """Combine the p-values of all tests using Fisher's method.

    Uniformity is tested per symbol, which detects repetition, and per character class (uppercase,
    lowercase, other), which has statistical power even when the token is shorter than its alphabet.
    """
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    values = np.frombuffer(token.encode().translate(translation_table), dtype=np.uint8)
    char_classes = [symbol.isupper() + 2 * symbol.islower() for symbol in alphabet]
    p_values = (
        uniformity_test(values, np.arange(len(alphabet))),
        uniformity_test(values, np.unique(char_classes, return_inverse=True)[1]),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values, len(alphabet)),
    )
    statistic = -2 * sum(
        math.log(max(p_value, sys.float_info.min)) for p_value in p_values
    )
    return chi_squared_tail(statistic, 2 * len(p_values))


def p_value_to_level(p_value: float) -> int:
    """Bin a p-value on a logarithmic scale; higher levels are less random."""
    return min(
        int(-_LEVELS_PER_DECADE * math.log10(max(p_value, sys.float_info.min))),
        _MAX_LEVEL,
    )


def rejection_level(counts_by_level: Mapping[int, int], rate: float) -> int:
    """Return the lowest level that Benjamini-Hochberg rejects at the given false discovery rate.

    Each level is treated as its largest p-value, so binning never rejects more than the exact
    procedure.
    """
    total = count_at_or_above = sum(counts_by_level.values())
    for level, count in sorted(counts_by_level.items()):
        if 10 ** (-level / _LEVELS_PER_DECADE) <= rate * count_at_or_above / total:
            return level
        count_at_or_above -= count
    return _MAX_LEVEL + 1
