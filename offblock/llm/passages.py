"""Split texts into overlapping passages of hashed words and compute their TF-IDF weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.batches import (
    to_lowercase_code_points,
    sizes_to_offsets,
    aggregate_array,
    iter_text_slices,
)

PASSAGE_WORDS, STRIDE = 32, 16
# Words are hashed into 2 ** TERM_BITS terms, so the weight vector has a fixed size. Term 0 pads short passages.
TERM_BITS = 18
MAX_BATCH_TEXT_BYTES = 2**19

_HASH_BASE = 0x01000193
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first `count` powers of `base`, modulo 2 ** 32."""
    low_powers = np.full(1024, base, np.uint32).cumprod(dtype=np.uint32)
    high_powers = np.full(count // 1024 + 1, low_powers[-1]).cumprod(dtype=np.uint32)
    return np.outer(high_powers, low_powers).ravel()[:count]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each lowercased alphanumeric word, and each text's offset into the hash array."""
    codes, offsets = to_lowercase_code_points(texts, str.isalnum)
    is_word_char = codes != 0
    starts = np.flatnonzero(is_word_char[1:] & ~is_word_char[:-1]) + 1
    # Compute polynomial hash terms over the whole array, sum them per word, then normalize each sum to position 0.
    sums = np.add.reduceat(
        codes * _powers(_HASH_BASE, len(codes)), starts, dtype=np.uint32
    )
    return sums * _powers(pow(_HASH_BASE, -1, 2**32), len(codes))[
        starts
    ], np.searchsorted(starts, offsets)


class Passages:
    """Sliding windows of `PASSAGE_WORDS` words, `STRIDE` words apart, covering every word of every text.

    The last window is aligned to the end of its text. A text shorter than a window yields one passage, and a
    text with no words yields none.
    """

    def __init__(self, texts: pa.Array):
        self.words, self.text_offsets = hash_words(texts)
        lengths = np.diff(self.text_offsets)
        max_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        counts = np.where(lengths > 0, -(-max_starts // STRIDE) + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        window_index = np.arange(len(self.text)) - sizes_to_offsets(counts)[self.text]
        self.start = self.text_offsets[self.text] + np.minimum(
            window_index * STRIDE, max_starts[self.text]
        )
        self.length = np.minimum(lengths, PASSAGE_WORDS)[self.text]

        terms = np.maximum(
            (self.words ^ self.words >> 15) * _HASH_MULTIPLIER >> 32 - TERM_BITS, 1
        ).view(np.int32)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(terms, (0, PASSAGE_WORDS)), PASSAGE_WORDS
        )[self.start]
        short_indices = np.flatnonzero(self.length < PASSAGE_WORDS)
        windows[short_indices] *= (
            np.arange(PASSAGE_WORDS) < self.length[short_indices, None]
        )
        # One column per passage, sorted so that duplicate terms are adjacent.
        self.terms = np.sort(windows, axis=1).T.astype(np.intp, order="C")

    def __len__(self) -> int:
        return len(self.text)

    def around(self, passage_index: int, margin: int) -> np.ndarray:
        """Return a passage's word hashes, with up to `margin` words of context from the same text on each side."""
        text_start, text_end = self.text_offsets[self.text[passage_index] :][:2]
        start = self.start[passage_index]
        return self.words[
            max(text_start, start - margin) : min(
                text_end, start + PASSAGE_WORDS + margin
            )
        ]

    def distinct_terms(self) -> np.ndarray:
        """Return the terms of all passages, deduplicated within each passage."""
        return np.concatenate(
            [self.terms[0], self.terms[1:][self.terms[1:] != self.terms[:-1]]]
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        # The n-th occurrence of a term adds 2n - 1 to its squared term frequency.
        increments = np.ones(self.terms.shape, np.float32)
        for pos in range(1, PASSAGE_WORDS):
            increments[pos] += (increments[pos - 1] + 1) * (
                self.terms[pos] == self.terms[pos - 1]
            )
        return np.sqrt(np.einsum("ij,ij->j", increments, idf.take(self.terms) ** 2))


def compute_idf(texts_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over the ``text`` column, treating passages as documents, and the passage count."""

    def update_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for chunk in iter_text_slices(batch["text"], MAX_BATCH_TEXT_BYTES):
            passages = Passages(batch["text"][chunk])
            np.add.at(counts, passages.distinct_terms(), 1.0)
            counts[-1] += len(passages)

    counts = aggregate_array(
        texts_df.select("text"), update_counts, (2**TERM_BITS + 1,)
    )
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[-1])


def mean_squared_idf(idf: np.ndarray) -> float:
    """Return the mean squared IDF, weighted by each term's frequency in the corpus."""
    frequencies = np.exp(-idf[1:].astype(float))
    weights = frequencies - frequencies.min()
    return float(weights @ idf[1:] ** 2 / weights.sum()) if weights.any() else 0.0
