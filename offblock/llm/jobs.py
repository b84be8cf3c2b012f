"""Jobs that run the corpus operators on full tables in a data directory and return results that are easy to audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import bpe
from offblock.llm.chat import render_chats_per_speaker, with_token_masks
from offblock.llm.decontamination import find_contamination, with_suffix_answers
from offblock.llm.language import fit_language_model
from offblock.llm.pii import LEARNED_KIND, find_pii
from offblock.llm.pii_rules import KINDS
from offblock.llm.search import top_k
from offblock.llm.sharding import assign_shards
from offblock.llm.simhash import near_duplicate_groups
from offblock.llm.tables import read_corpus_table, repartition_if_small, text_or_empty
from offblock.llm.token_store import read_token_store, write_token_store
from offblock.sources.workspace import new_scratch_dir


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Find the top `k` other vectors by inner product for every 20th id, with components quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(64 * component.cast("double"))
        )

    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k)


def token_store_round_trip(
    spark: SparkSession, data_dir: str, *, out: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the documents to a range-coded token store, read it back, and return each one's offset, length and checksum."""
    path = out or new_scratch_dir(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, end_id)
    stored_df = read_token_store(spark, path)
    return stored_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards balanced by byte size, colocating identical texts. Null text is treated as empty."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    assigned_df = assign_shards(
        documents_df,
        shards,
        group=F.col("digest"),
        size=F.col("size"),
        order=F.col("doc_id"),
    )
    # grown_shard is null because only key-based sharding can predict a row's shard after another shard is added.
    return assigned_df.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on two thirds of the documents; flag the rest as held out."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = fit_language_model(documents_df.filter(~is_held_out)).predict("text")
    predictions_df = repartition_if_small(documents_df).select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum overlap and matching benchmark item ids."""
    benchmark_df = with_suffix_answers(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark_df
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.overlap"), F.lit(0.0)).alias("overlap"),
        F.array_join("matches.item_id", ",").alias("items"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all spans, including learned ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != LEARNED_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant, and add token ids and loss masks."""
    examples_df = render_chats_per_speaker(
        read_corpus_table(spark, data_dir, "conversations"), speaker="role"
    )
    return with_token_masks(examples_df)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
