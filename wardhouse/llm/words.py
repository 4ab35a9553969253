"""Word tokenisation and n-gram hashing. Null text is treated as empty."""

import string
from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def split_words(text: ColumnOrName) -> Column:
    """Split a text column into words on ASCII whitespace."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def count_words(text: ColumnOrName) -> Column:
    """Count the words in a text column, as tokenised by `split_words`."""
    return F.size(split_words(text)).cast("long")


def split_at_spaces(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text on ASCII whitespace, lowercasing ASCII letters."""
    return (text or b"").lower().split()


def split_at_punctuation(text: bytes | None) -> list[bytes]:
    """Split UTF-8 text into tokens of letters, digits and non-ASCII characters, lowercasing ASCII letters."""
    return (text or b"").translate(_PUNCTUATION_TO_SPACE).split()


def odd_multiplier(index: int, seed: int = 0) -> np.uint64:
    """Return a deterministic pseudorandom odd multiplier for the given index and seed."""
    return np.uint64(xxhash.xxh3_64_intdigest(index.to_bytes(8), seed) | 1)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values to one value, in a logarithmic number of passes.

    `combine(left, right, span)` merges two windows of `span` values each, which may overlap in the last pass.
    """
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in a sequence of word or byte hashes."""
    return reduce_windows(
        hashes, n, lambda left, right, span: left * odd_multiplier(span) + right
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than `numpy.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
