"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII redaction and BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns, including extra columns with any name. Every stage processes texts
without truncation, accepts null or duplicate ids and nulls in any other column, and returns an empty result
for empty input. Only near-deduplication removes duplicate rows.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import bpe
from offblock.llm.decontamination import drop_contaminated, with_suffix_answers
from offblock.llm.language import keep_known_languages, fit_language_model
from offblock.llm.pii import redact_pii
from offblock.llm.simhash import drop_near_duplicates
from offblock.llm.tables import read_corpus_table, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Approximate word count of 16 MB of text; see `_with_arrow_batch_limit`.
_BLOCK_WORDS = 3_000_000


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to cap Arrow batches at 16 MB, unless the session already sets a limit.

    Executors and their Python workers retain much of the memory used by their largest batch in all later stages.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "16000000"))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that match a language in the labelled documents. Null texts and texts with no letters are dropped."""
    return keep_known_languages(docs, fit_language_model(docs))


@_with_arrow_batch_limit
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Duplicate rows form one cluster, as do all blank texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


@_with_arrow_batch_limit
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, with_suffix_answers(read_corpus_table(spark, sf_dir, "benchmark"))
    )


@_with_arrow_batch_limit
def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept and nulls are preserved."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


@_with_arrow_batch_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, the decoded ``text`` and ``n_tokens`` for each row. Null text is treated as empty."""
    encoded_df = bpe.encode_and_decode(docs, block_words=_BLOCK_WORDS, store_ids=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
