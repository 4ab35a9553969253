"""MinHash signatures and in-memory pairwise comparison of the few hundred documents a task processes at a time."""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

from wardhouse.llm.words import (
    distinct,
    hash_ngrams,
    hash_words,
    odd_multiplier,
    split_at_spaces,
)

BYTES_PER_MINHASH = 2

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


def _factorize(values: Sequence[bytes] | np.ndarray) -> np.ndarray:
    """Encode values as integer codes below `len(values)`, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class MinHasher:
    """Compares texts by Jaccard similarity of word shingles, with signatures sized for a percentage threshold.

    For a pair exactly at the threshold, `false_negative_rate` bounds both the probability of sharing no LSH band and
    that of failing the signature comparison. More similar pairs are missed far less often.
    """

    def __init__(
        self,
        threshold_pct: int = 80,
        shingle_words: int = 5,
        band_rows: int = 6,
        false_negative_rate: float = 1e-6,
        seed: int = 1,
    ) -> None:
        if not 50 <= threshold_pct < 100:
            raise ValueError("the threshold must be from 50 to 99 percent")
        self.threshold_pct = threshold_pct
        self.shingle_words = shingle_words
        self.band_rows = band_rows
        threshold = threshold_pct / 100
        self.bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-(threshold**band_rows))
        )
        num_perm = self.bands * band_rows
        self.multipliers = np.array([odd_multiplier(i, seed) for i in range(num_perm)])
        binomial_pmf = (
            math.exp(
                math.log(math.comb(num_perm, k))
                + k * math.log(threshold)
                + (num_perm - k) * math.log1p(-threshold)
            )
            for k in range(num_perm)
        )
        self.least_agreement = sum(
            cdf <= false_negative_rate for cdf in accumulate(binomial_pmf)
        )

    def _hashed_shingles(self, words: list[bytes]) -> np.ndarray:
        return distinct(
            hash_ngrams(hash_words(words), min(self.shingle_words, len(words)))
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the hashes of a text's distinct shingles. A text shorter than `shingle_words` is a single shingle."""
        return self._hashed_shingles(split_at_spaces(text)).view(np.int64)

    def sketch(self, text: bytes | None) -> tuple[int, bytes | None, bytes | None]:
        """Return a text's shingle count, a digest of its words, and its MinHash signature.

        The signature stores 16 bits of the minimum under each multiply-shift hash function.
        """
        words = split_at_spaces(text)
        if not words:
            return 0, None, None
        shingles = self._hashed_shingles(words)
        minhashes = shingles[0] * self.multipliers
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None] * self.multipliers
            )
            minhashes = np.minimum(minhashes, hashes.min(axis=0))
        digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
        # Keep the middle bits, since the high bits of a minimum are almost always zero.
        return len(shingles), digest, (minhashes >> 24).astype("<u2").tobytes()

    def compare_signatures(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Return a boolean matrix of the signature pairs with enough matching values to be candidates."""
        minhashes = np.frombuffer(b"".join(signatures), "<u2").reshape(
            len(signatures), -1
        )
        return (
            np.array([(minhashes == row).sum(axis=1) for row in minhashes])
            >= self.least_agreement
        )

    def _exact_shingles(
        self, texts: Sequence[bytes | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingle ids and text indices, sorted by shingle. Ids are exact, not hashed."""
        width = self.shingle_words
        padded = [
            words and words + [b""] * (width - len(words))
            for words in map(split_at_spaces, texts)
        ]
        words = _factorize([*chain.from_iterable(padded), *[b""] * width])
        text_ids = np.repeat(np.arange(len(texts) + 1), [*map(len, padded), width])
        num_words = len(words) - width
        shingles = words[:num_words]
        for offset in range(1, width):
            shingles = _factorize(
                shingles * len(words) + words[offset : offset + num_words]
            )
        within_text = (
            text_ids[:num_words] == text_ids[width - 1 : width - 1 + num_words]
        )
        return np.divmod(
            distinct((shingles * len(texts) + text_ids[:num_words])[within_text]),
            len(texts),
        )

    def compare_texts(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Return a boolean matrix of the text pairs whose exact Jaccard similarity meets the threshold."""
        shingles, text_ids = self._exact_shingles(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingles)[shingles] > 1
        columns = _factorize(shingles[is_shared])
        text_ids = text_ids[is_shared]
        overlap = np.zeros((len(texts), len(texts)))
        for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(texts), columns[batch][-1] - start + 1), np.float32
            )
            incidence[text_ids[batch], columns[batch] - start] = 1
            overlap += incidence @ incidence.T
        return (overlap > 0) & (
            100 * overlap >= self.threshold_pct * (sizes[:, None] + sizes - overlap)
        )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
