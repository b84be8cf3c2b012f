"""Detect benchmark items in a corpus, including paraphrased ones, using latent semantic retrieval.

1. Documents and items are split into overlapping passages, with TF-IDF weights computed over all of them.
2. A distributed randomised SVD of those passages produces a latent space over the benchmark's terms.
3. Every document passage is projected into that space and compared with the benchmark passages by cosine similarity.
4. A candidate is a match if its word-level longest common subsequence meets a threshold, which is lower when the
   item's answer appears nearby.

The benchmark is sent to the tasks in blocks of bounded size. For each block, the documents are scanned twice to fit
the latent space and once to search it.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from offblock.llm.batches import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from offblock.llm.passages import (
    PASSAGE_WORDS,
    STRIDE,
    MAX_BATCH_TEXT_BYTES,
    Passages,
    hash_words,
    compute_idf,
    mean_squared_idf,
)
from offblock.llm.svd import randomized_svd
from offblock.llm.tables import (
    row_key,
    repartition_if_small,
    materialize,
    unpack_row_struct,
)
from offblock.operators.skew import Lookup

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answered": pa.bool_(),
    }
)
_MAX_COLUMNS = 2**16
_PASSAGE_BATCH_SIZE = 256
# Shorter overlaps are treated as coincidental, unless they cover the whole item.
_MIN_SHARED_WORDS = 8
_ANSWER_MARGIN = 4 * PASSAGE_WORDS


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and match verification.

    rank: number of dimensions in the latent space.
    fit_passages: deprecated and ignored. Weighting, fitting and search always use every passage.
    min_cosine: minimum cosine similarity for a candidate, as a fraction of what a verbatim copy would score.
    min_overlap: minimum fraction of a benchmark passage's words that a match must contain in the same order.
    min_answered_overlap: minimum overlap when the item's answer appears nearby.
    block_bytes: approximate size of each block of benchmark text that is indexed and sent to the tasks.
    """

    rank: int = 128
    fit_passages: int | None = None
    min_cosine: float = 0.35
    min_overlap: float = 0.6
    min_answered_overlap: float = 0.4
    block_bytes: int = 2**23

    def __post_init__(self) -> None:
        if self.fit_passages is not None:
            warnings.warn(
                "fit_passages is ignored: the space is fitted on every passage",
                FutureWarning,
                stacklevel=3,
            )


def lcs_length(pattern: list[int], words: list[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in filter(position_masks.__contains__, words):
        matched = unmatched & position_masks[word]
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def _max_overlap(pattern: list[int], words: list[int], min_overlap: float) -> float:
    """Return the largest fraction of `pattern` found in order in a window twice its length, or 0 if below `min_overlap`."""
    min_shared = max(min_overlap * len(pattern), min(len(pattern), _MIN_SHARED_WORDS))
    if lcs_length(pattern, words) < min_shared:
        return 0.0
    starts = range(0, max(len(words) - len(pattern), 1), max(len(pattern) // 2, 1))
    max_shared = max(
        lcs_length(pattern, words[start : start + 2 * len(pattern)]) for start in starts
    )
    return max_shared / len(pattern) if max_shared >= min_shared else 0.0


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    if not 0 < len(phrase) <= len(words):
        return False
    return bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase)
        .all(axis=1)
        .any()
    )


def _tf_idf_rows(
    texts: pa.RecordBatch, idf: np.ndarray, column_of: np.ndarray
) -> Batches:
    """Yield a sparse TF-IDF vector per passage of ``text``, scaled to norm ``weight`` before dropping terms with no column."""
    for batch in (
        texts[row_slice]
        for row_slice in iter_text_slices(texts["text"], MAX_BATCH_TEXT_BYTES)
    ):
        passages = Passages(batch["text"])
        scales = (
            batch["weight"].to_numpy()[passages.text] / passages.norms(idf)
        ).astype(np.float32)
        terms = passages.terms.T.ravel()
        positions = np.flatnonzero((column_of > 0).take(terms))
        terms = terms.take(positions)
        passage_indices = positions // PASSAGE_WORDS
        offsets = sizes_to_offsets(
            np.bincount(passage_indices, minlength=len(passages))
        )
        arrays = column_of.take(terms), idf.take(terms) * scales.take(passage_indices)
        yield pa.record_batch(
            [to_list_array(array, offsets) for array in arrays], ["columns", "values"]
        )


class _BenchmarkIndex:
    """Search index for a block of benchmark `items`, in the latent space spanned by `components` (one row per term column)."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        column_of: np.ndarray,
        components: np.ndarray,
        settings: RetrievalConfig,
    ):
        self.idf = idf
        self.column_of = column_of
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.passages = Passages(items["text"])
        answer_words, answer_offsets = hash_words(items["answer"])
        self.answers = np.split(answer_words, answer_offsets[1:-1])

        weights = np.zeros(len(components))
        np.maximum.at(weights, column_of, idf * (column_of > 0))
        self.projection = np.ascontiguousarray(
            components * weights[:, None], np.float32
        )
        norms = self.passages.norms(idf)
        latent = self._project(self.passages.terms) / norms[:, None]
        latent_norms = np.linalg.norm(latent, axis=1)
        self.targets = latent / np.maximum(latent_norms, 1e-9)[:, None]
        # A verbatim copy's cosine is the passage's norm after projection, reduced by the other words in its window.
        # Those words matter most when the item is short, or has leaked so often that its terms have low IDF.
        context_sq_norms = np.maximum(
            PASSAGE_WORDS - self.passages.length, STRIDE // 2
        ) * mean_squared_idf(idf)
        self.floors = (
            settings.min_cosine
            * latent_norms
            * norms
            / np.sqrt(norms**2 + context_sq_norms)
        ).astype(np.float32)

    def _project(self, terms: np.ndarray) -> np.ndarray:
        latent = np.zeros((terms.shape[1], self.projection.shape[1]), np.float32)
        for columns in self.column_of.take(terms):
            latent += self.projection.take(columns, axis=0)
        return latent

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage index, benchmark passage index, cosine) for each pair that meets the cosine threshold."""
        norms = passages.norms(self.idf)
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            batch_slice = slice(start, start + _PASSAGE_BATCH_SIZE)
            cosines = (
                self._project(passages.terms[:, batch_slice]) / norms[batch_slice, None]
            ) @ self.targets.T
            rows, targets = np.unravel_index(
                np.flatnonzero(cosines >= self.floors), cosines.shape
            )
            yield from zip(
                (rows + start).tolist(),
                targets.tolist(),
                cosines[rows, targets].tolist(),
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best match for every benchmark item it contains."""
        passages = Passages(texts)
        best_matches = [{} for _ in range(len(texts))]
        min_overlap = min(self.settings.min_overlap, self.settings.min_answered_overlap)
        for passage_idx, target_idx, cosine in (
            self._candidates(passages) if len(self.passages) else ()
        ):
            pattern = self.passages.around(target_idx, 0)
            item_idx = self.passages.text[target_idx]
            text_idx = passages.text[passage_idx]
            overlap = _max_overlap(
                pattern.tolist(),
                passages.around(passage_idx, PASSAGE_WORDS).tolist(),
                min_overlap,
            )
            if not overlap:
                continue
            has_answer = _contains_phrase(
                passages.around(passage_idx, _ANSWER_MARGIN), self.answers[item_idx]
            )
            if has_answer or overlap >= self.settings.min_overlap:
                match = (
                    overlap,
                    has_answer,
                    cosine,
                    int(passages.start[passage_idx] - passages.text_offsets[text_idx]),
                )
                best_matches[text_idx][self.item_ids[item_idx]] = max(
                    match, best_matches[text_idx].get(self.item_ids[item_idx], match)
                )
        fields = ("item_id", "overlap", "answered", "cosine", "word")
        matches = [
            [
                dict(zip(fields, (item_id, *match)))
                for item_id, match in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def matches(self) -> Column:
        @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
        def benchmark_matches(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.search(texts[row_slice])
                    for row_slice in iter_text_slices(texts, MAX_BATCH_TEXT_BYTES)
                ]
            )

        # Mark the UDF as nondeterministic so that the optimizer does not re-evaluate it for every reference.
        return benchmark_matches.asNondeterministic()("text")


def _fit_index(
    items_df: DataFrame,
    corpus_df: DataFrame,
    num_passages: int,
    idf: np.ndarray,
    settings: RetrievalConfig,
) -> _BenchmarkIndex:
    """Index a benchmark block in a latent space fitted on that block and the corpus, which has `num_passages` passages."""
    table = items_df.toArrow().sort_by(
        [(name, "ascending") for name in items_df.columns]
    )
    passages = Passages(table["text"])
    # Terms that appear in no item cannot contribute to a match. They count towards a passage's norm but get no column.
    terms = np.setdiff1d(passages.terms, [0])
    column_of = np.zeros(len(idf), np.int32)
    column_of[terms] = np.arange(len(terms)) % _MAX_COLUMNS + 1
    # Cap the corpus's total weight at the benchmark's, otherwise the corpus would dominate the latent space.
    corpus_weight = min(1.0, len(passages) / max(num_passages, 1)) ** 0.5
    texts_df = items_df.select("text", F.lit(1.0).alias("weight")).union(
        corpus_df.select("text", F.lit(corpus_weight))
    )
    vectorize = partial(_tf_idf_rows, idf=idf, column_of=column_of)
    _, components = randomized_svd(
        texts_df, int(column_of.max()) + 1, settings.rank, expand=vectorize
    )
    return _BenchmarkIndex(table, idf, column_of, components, settings)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``matches``."""
    docs = repartition_if_small(docs)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    texts_df = docs.select("text")
    idf, num_passages = compute_idf(texts_df.union(benchmark.select("text")))

    benchmark_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 0
    )
    num_blocks = benchmark_bytes // settings.block_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        matches = _fit_index(
            items_df.where(block == block_id), texts_df, num_passages, idf, settings
        ).matches()
        return docs.select(
            F.struct("*").alias("row"), row_key().alias("key"), matches.alias("matches")
        )

    # Materialize the matches of every block but the first, so that only one index is in memory at a time.
    match_dfs = [
        materialize(search_block(n).where("size(matches) > 0").drop("row"), "matches")
        for n in range(1, num_blocks)
    ]
    if not match_dfs:
        return search_block(0)
    extra_matches_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(F.flatten(F.collect_set("matches")).alias("further"))
    )
    joined_df = search_block(0).join(
        Lookup(extra_matches_df, ["key"]).hinted, "key", "left"
    )
    return joined_df.withColumn(
        "matches", F.concat("matches", F.coalesce("further", F.array()))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items found anywhere in ``text``, sorted by ``item_id``.

    `benchmark` has ``item_id``, ``text`` and optionally ``answer``. Each match has the start offset of its best
    passage (``word``), that passage's latent ``cosine`` and ``overlap``, and whether the answer is nearby (``answered``).

    Matching ignores case and punctuation. Texts and items that are null or have no words never match, and neither do
    null or empty answers. Items are deduplicated, while duplicate documents each get their own matches. Ids may be
    null. An existing ``matches`` column is replaced and all others are preserved. Either input may be empty.
    """
    return unpack_row_struct(
        _with_matches(docs, benchmark, settings), matches=F.sort_array("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, preserving all columns."""
    return unpack_row_struct(
        _with_matches(docs, benchmark, settings).where("size(matches) = 0")
    )


def with_suffix_answers(benchmark: DataFrame, words: int = 3) -> DataFrame:
    """Set each item's ``answer`` to its last `words` words, for text completion benchmarks."""
    item_words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0)
    return benchmark.withColumn(
        "answer", F.array_join(F.slice(item_words, -words, words), " ")
    )
