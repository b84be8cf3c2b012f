"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product (binding) of
its three letter vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram
vectors, and a language's prototype is the same sum over all its training texts. The predicted language is the one
whose prototype has the highest cosine similarity to the profile. Trigrams are weighted by the square root of their
count so that frequent trigrams do not dominate.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import (
    Batches,
    to_lowercase_code_points,
    aggregate_array,
    iter_text_slices,
)
from offblock.llm.tables import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CODE_BITS = 21
_TEXT_BYTES = 2**20
_PROFILES_AT_ONCE = 256
_VECTORS_AT_ONCE = 512


def _trigram_counts(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count trigrams per group of texts and return parallel arrays of trigrams, group ids and counts.

    One trigram is centered on each letter. All non-letter characters map to the same blank symbol.
    """
    codes, offsets = to_lowercase_code_points(texts, str.isalpha)
    letter_positions = np.flatnonzero(codes[1:-1])
    packed = codes[:-2].astype(np.int64)
    for next_codes in (codes[1:-1], codes[2:]):
        packed <<= _CODE_BITS
        packed |= next_codes
    encoded = pa.array(packed.take(letter_positions)).dictionary_encode()
    stride = int(group_ids.max()) + 1
    dtype = np.int32 if stride * len(encoded.dictionary) < 2**31 else np.int64
    trigram_groups = np.repeat(
        group_ids.astype(dtype), np.diff(np.searchsorted(letter_positions, offsets))
    )
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(dtype) * stride + trigram_groups,
        return_counts=True,
    )
    return encoded.dictionary.to_numpy()[keys // stride], keys % stride, counts


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the vector for each trigram, where a trigram is packed as three 21-bit code points."""
    codes = trigrams[:, None] >> _CODE_BITS * np.arange(3) & (1 << _CODE_BITS) - 1
    letters, indices = np.unique(codes, return_inverse=True)
    digests = b"".join(
        hashlib.shake_128(b"%d" % letter).digest(dimensions // 8) for letter in letters
    )
    bits = np.frombuffer(digests, np.uint8).reshape(len(letters), -1)
    # A set bit represents -1, so multiplication is XOR.
    trigram_bits = np.bitwise_xor.reduce(
        [np.roll(bits, pos, axis=1)[indices[:, pos]] for pos in range(3)]
    )
    return (1 - 2 * np.unpackbits(trigram_bits, axis=1).view(np.int8)).astype(
        np.float32
    )


def _accumulate_profiles(
    profiles: np.ndarray,
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add each weighted trigram vector to its group's profile in place."""
    order = np.argsort(trigrams, kind="stable")
    unique_trigrams, columns = np.unique(trigrams[order], return_inverse=True)
    for start in range(0, len(unique_trigrams), _VECTORS_AT_ONCE):
        vectors = trigram_vectors(
            unique_trigrams[start : start + _VECTORS_AT_ONCE], profiles.shape[1]
        )
        chunk = slice(*np.searchsorted(columns, [start, start + _VECTORS_AT_ONCE]))
        weights = np.zeros((len(profiles), len(vectors)), np.float32)
        weights[group_ids[order[chunk]], columns[chunk] - start] = np.sqrt(
            counts[order[chunk]]
        )
        profiles += weights @ vectors


def compute_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Compute one profile per text, without truncation. Null texts and texts with no letters get a zero vector."""
    profiles = np.zeros((len(texts), dimensions), np.float32)
    _accumulate_profiles(profiles, *_trigram_counts(texts, np.arange(len(texts))))
    return profiles


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: `languages` in ascending order, each with a unit-length prototype."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype clipped to [0, 1].

        Texts are never truncated. Texts that are null, empty or have no letters get ``und`` with score 0, as do
        all texts if the model has no languages. Ties go to the language that sorts first.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = self.prototypes

        def classify(texts: pa.Array) -> pa.Array:
            profiles = compute_profiles(texts, prototypes.shape[1])
            norms = np.sqrt(np.einsum("ij,ij->i", profiles, profiles))
            cosines = profiles @ prototypes.T / np.maximum(norms, 1)[:, None]
            # The last column is "undetermined". It is selected only for a zero profile or an empty model.
            label_indices = np.column_stack(
                [cosines, np.where(norms > 0, -2, 2)]
            ).argmax(axis=1)
            scores = np.minimum(cosines.max(axis=1, initial=0), 1).astype(float)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    classify(texts[chunk])
                    for chunk in iter_text_slices(texts, _TEXT_BYTES, _PROFILES_AT_ONCE)
                ]
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference.
        return predict_language.asNondeterministic()(text)


def fit_language_model(labelled_df: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of every row with that label.

    Rows with a null label or no letters are skipped, and duplicate rows are all counted. Other columns are
    ignored. Raises ValueError for more than `MAX_LANGUAGES` labels, since prototypes are shipped to every task.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")
    labelled_df = labelled_df.select("lang", "text").dropna()
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def count_trigrams(batches: Batches) -> Batches:
        for sub_batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], _TEXT_BYTES)
        ):
            columns = _trigram_counts(
                sub_batch["text"], sub_batch["language"].to_numpy()
            )
            yield pa.record_batch(
                [column.astype(np.int64) for column in columns],
                ["trigram", "language", "count"],
            )

    def update_prototypes(batch: pa.RecordBatch, prototypes: np.ndarray) -> None:
        _accumulate_profiles(
            prototypes, *(column.to_numpy() for column in batch.columns)
        )

    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    texts_df = repartition_if_small(labelled_df).select(
        language_index.alias("language"), "text"
    )
    counts_df = texts_df.mapInArrow(
        count_trigrams, "trigram bigint, language bigint, count bigint"
    )
    prototypes = aggregate_array(
        counts_df.groupBy("trigram", "language").sum("count"),
        update_prototypes,
        (len(languages), dimensions),
    )
    norms = np.linalg.norm(prototypes, axis=1)
    fitted_languages = tuple(
        language for language, norm in zip(languages, norms) if norm
    )
    return LanguageModel(
        fitted_languages,
        (prototypes[norms > 0] / norms[norms > 0, None]).astype(np.float32),
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.08
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least `min_score` in one of the model's languages, keeping all columns.

    The default threshold is well above the cosine similarity of unrelated vectors, about ``dimensions ** -0.5``.
    Texts that are null or have no letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict("text")
    is_known_language = F.exists(
        F.array(prediction), lambda pred: (pred.score >= min_score) & (pred.score > 0)
    )
    return repartition_if_small(docs).filter(is_known_language)
