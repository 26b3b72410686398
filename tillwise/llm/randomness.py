"""Statistical tests of whether a token is uniformly random, and p-value threshold selection."""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tillwise.llm import arrays
from tillwise.llm.texts import Texts, build_byte_class_table

# Alphabets used to encode secret keys, smallest first. The last is a superset of all the others.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}
# Lower edges of the p-value histogram bins. Ordinary words rarely fall in the last bin.
P_VALUE_BIN_EDGES = np.append(0, 2 ** np.linspace(-23, -3, 81))

_ALPHABET_MEMBERSHIP = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in ENCODINGS.values()]
)
_ALPHABET_BITMASKS = (_ALPHABET_MEMBERSHIP << np.arange(len(ENCODINGS))[:, None]).sum(
    axis=0
)
_ALPHABET_SIZES = _ALPHABET_MEMBERSHIP.sum(axis=1)
_SYMBOL_INDICES = np.cumsum(_ALPHABET_MEMBERSHIP, axis=1) - 1
_MIXED_CASE_MASK = _ALPHABET_BITMASKS[ord("z")] & _ALPHABET_BITMASKS[ord("Z")]
# Character classes: digits, uppercase letters and everything else.
_CHAR_CLASSES = np.frombuffer(build_byte_class_table(rb"[0-9]", rb"[A-Z]"), np.uint8)
_CHAR_CLASS_PROBABILITIES = np.array(
    [
        np.bincount(_CHAR_CLASSES[row], minlength=3) / row.sum()
        for row in _ALPHABET_MEMBERSHIP
    ]
)
_erfc = np.vectorize(math.erfc, otypes=[float])


def infer_encodings(tokens: Texts) -> np.ndarray:
    """Return the index in `ENCODINGS` of the smallest alphabet that covers each token.

    Tokens without digits are matched only against mixed-case alphabets. Otherwise every long word
    would pass as a random sample from a single-case alphabet.
    """
    candidate_masks = np.bitwise_and.reduceat(
        _ALPHABET_BITMASKS[tokens.data], tokens.offsets[:-1]
    )
    has_digit = arrays.segment_sums(_CHAR_CLASSES[tokens.data] == 1, tokens.offsets) > 0
    candidate_masks = np.where(
        has_digit, candidate_masks, candidate_masks & _MIXED_CASE_MASK
    )
    return np.bitwise_count((candidate_masks & -candidate_masks) - 1).astype(np.int64)


def run_test_battery(tokens: Texts, encodings: np.ndarray) -> np.ndarray:
    """Return four rows of p-values, each roughly uniform for random tokens and small otherwise.

    The rows are chi-squared goodness-of-fit tests on character and character-class frequencies, a
    runs test above and below the alphabet's midpoint, and a serial correlation test.
    """
    token_idx = arrays.segment_ids(tokens.offsets)
    lengths = np.diff(tokens.offsets)
    symbols = _SYMBOL_INDICES[encodings[token_idx], tokens.data]
    alphabet_sizes = _ALPHABET_SIZES[encodings]
    symbol_counts = _count_matrix(
        token_idx, symbols, len(tokens), _ALPHABET_SIZES.max()
    )
    symbol_chi2 = (symbol_counts**2).sum(axis=1) * alphabet_sizes / lengths - lengths
    expected = _CHAR_CLASS_PROBABILITIES[encodings] * lengths[:, None]
    class_counts = _count_matrix(token_idx, _CHAR_CLASSES[tokens.data], len(tokens), 3)
    class_chi2 = ((class_counts - expected) ** 2 / np.maximum(expected, 1e-9)).sum(
        axis=1
    )
    standardized = (symbols - ((alphabet_sizes - 1) / 2)[token_idx]) / np.sqrt(
        (alphabet_sizes**2 - 1) / 12
    )[token_idx]

    def autocorrelation_p_value(series: np.ndarray) -> np.ndarray:
        products = series[1:] * series[:-1] * (token_idx[1:] == token_idx[:-1])
        z_score = np.bincount(token_idx[1:], products, len(tokens)) / np.sqrt(
            np.maximum(lengths - 1, 1)
        )
        return _erfc(np.abs(z_score) / math.sqrt(2))

    return np.array(
        [
            _chi_squared_p_value(symbol_chi2, alphabet_sizes - 1),
            _chi_squared_p_value(class_chi2, np.count_nonzero(expected, axis=1) - 1),
            autocorrelation_p_value(np.sign(standardized)),
            autocorrelation_p_value(standardized),
        ]
    )


def combine_p_values(p_values: np.ndarray) -> np.ndarray:
    """Combine the rows returned by `run_test_battery` using Fisher's method.

    The last two tests are correlated, so Brown's correction reduces the degrees of freedom from
    eight to six.
    """
    half_chi2 = -0.75 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
    return np.exp(-half_chi2) * (1 + half_chi2 + half_chi2**2 / 2)


def find_threshold_bin(counts: np.ndarray, error_rate: float) -> int:
    """Return the lowest p-value bin whose tokens are classified as secrets.

    `counts` is a histogram of the p-values of comparable tokens over `P_VALUE_BIN_EDGES`.

    Two error rates are controlled at about `error_rate`. The Benjamini-Hochberg procedure first
    rejects tokens as non-random while limiting the false discovery rate. Short words often escape
    rejection, so the threshold is then raised until the expected number of random tokens accounts
    for nearly all tokens above it. That number is estimated from the last bin (Storey, 2002), with
    a margin of two standard errors.
    """
    counts_below = np.append(0, np.cumsum(counts)[:-1])
    bh_cutoff = np.flatnonzero(
        P_VALUE_BIN_EDGES * counts.sum() <= error_rate * counts_below
    )[-1]
    tail_count = counts[-1] + 1
    tail_edge = P_VALUE_BIN_EDGES[-1]
    estimated_random = (tail_count + 2 * math.sqrt(tail_count * tail_edge)) / (
        1 - tail_edge
    )
    meets_precision = estimated_random * (1 - P_VALUE_BIN_EDGES) >= (1 - error_rate) * (
        counts.sum() - counts_below
    )
    return int(bh_cutoff + meets_precision[bh_cutoff:].argmax())


def _count_matrix(
    row_idx: np.ndarray, col_idx: np.ndarray, n_rows: int, n_cols: int
) -> np.ndarray:
    return np.bincount(row_idx * n_cols + col_idx, minlength=n_rows * n_cols).reshape(
        n_rows, n_cols
    )


def _chi_squared_p_value(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return the upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return _erfc((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(2 * variance)) / 2
