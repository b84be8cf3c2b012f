"""PII detection by bootstrapping context patterns (based on Snowball, Agichtein and Gravano, 2000).

Fixed rules detect email addresses, IP addresses, card numbers and phone numbers. These seeds induce context
patterns such as ``call me <>``. Patterns and the identifiers they match form a bipartite graph that Spark scores
iteratively: each pattern is scored from the identifiers it extracts, and each identifier from the patterns that
extract it. This discovers identifiers that no rule matches, which become seeds for the next iteration.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from offblock.llm.pii_rules import (
    KINDS,
    PREFILTER_PATTERN,
    context_patterns,
    find_identifier_spans,
    find_rule_spans,
)
from offblock.llm.tables import (
    with_evaluation_barrier,
    row_key,
    repartition_if_small,
    materialize,
    unpack_row_struct,
)
from offblock.operators.skew import Lookup

LEARNED_KIND = "learned"

_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for bootstrapping.

    min_support: minimum number of distinct known identifiers a pattern must extract.
    min_confidence: minimum confidence for a pattern to be trusted. A pattern's confidence is
        ``sum(confidence) / (count + 1)`` over its distinct identifiers, with unknown identifiers scoring 0.
    iterations: maximum number of hops from a seed to a learned identifier. Higher values risk semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.7
    iterations: int = 3


def _extract_mentions(text: str) -> list[tuple]:
    spans = find_rule_spans(text)
    spans += [(None, start, end) for start, end in find_identifier_spans(text, spans)]
    return [
        (kind, start, end, text[start:end], context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def _hash_instance(column_name: str) -> Column:
    # Intermediate tables outlive the job, so store hashes rather than plaintext identifiers.
    return F.unhex(F.sha2(F.lower(column_name), 256))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier mention: ``key``, ``kind`` (null if no rule matches), span and ``patterns``."""

    @F.arrow_udf(from_arrow_type(pa.list_(_MENTION_TYPE)))
    def mentions_udf(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        mentions = [
            _extract_mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(mentions, pa.list_(_MENTION_TYPE))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference.
    mentions_df = repartition_if_small(docs).select(
        row_key().alias("key"),
        mentions_udf.asNondeterministic()("text").alias("mentions"),
    )
    return (
        with_evaluation_barrier(mentions_df)
        .select("key", F.inline("mentions"))
        .withColumn("instance", _hash_instance("instance"))
    )


def _select_trusted_patterns(
    edges_df: DataFrame, known_instances: Lookup, settings: BootstrapConfig
) -> DataFrame:
    pattern_scores = known_instances.join(
        edges_df, spread_by="pattern", how="left"
    ).groupBy("pattern")
    trust = F.sum("confidence") / (F.count("*") + 1)
    pattern_scores = pattern_scores.agg(
        F.count("confidence").alias("support"), trust.alias("trust")
    )
    return pattern_scores.where(
        (F.col("support") >= settings.min_support)
        & (F.round("trust", 9) >= settings.min_confidence)
    )


def bootstrap(
    mentions_df: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Score the pattern-identifier graph from `find_mentions`, seeded with rule matches and ``seeds.instance``.

    Returns each accepted ``instance`` with its ``confidence``, and each trusted ``pattern`` with its ``support``
    and ``trust``. Seeds have confidence 1. A learned identifier's confidence is the probability that at least one
    of its trusted patterns is correct (noisy-OR).
    """
    edges_df = materialize(
        mentions_df.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct(),
        "pii-graph",
    )
    all_seeds_df = mentions_df.where("kind IS NOT NULL").select("instance")
    if seeds is not None:
        all_seeds_df = all_seeds_df.union(
            seeds.select(_hash_instance("instance")).dropna()
        )
    known = Lookup(
        all_seeds_df.distinct().withColumn("confidence", F.lit(1.0)), ["instance"]
    )
    for _ in range(settings.iterations):
        matches_df = Lookup(
            _select_trusted_patterns(edges_df, known, settings), ["pattern"]
        ).join(edges_df, spread_by="instance")
        candidates_df = matches_df.groupBy("instance").agg(
            (1 - F.product(1 - F.col("trust"))).alias("confidence")
        )
        # Keep each identifier's initial confidence to avoid a feedback loop between it and its patterns.
        previous = known
        known = Lookup(
            known.table.union(candidates_df.join(known.hinted, "instance", "anti")),
            ["instance"],
        )
        if known.count == previous.count:
            break
    return known.table, _select_trusted_patterns(edges_df, known, settings)


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``spans``."""
    mentions_df = materialize(find_mentions(docs), "pii-mentions")
    accepted_df, _ = bootstrap(mentions_df, seeds, settings)
    pii_mentions_df = Lookup(accepted_df, ["instance"]).join(
        mentions_df, spread_by="key"
    )
    kind = F.coalesce("kind", F.lit(LEARNED_KIND))
    span = F.struct(kind.alias("kind"), "start", "end", "confidence")
    sortable_span = F.struct(
        "start",
        F.array_position(F.lit([*KINDS, LEARNED_KIND]), kind).alias("rank"),
        span.alias("span"),
    )
    spans_df = pii_mentions_df.groupBy("key").agg(
        F.sort_array(F.collect_set(sortable_span)).span.alias("spans")
    )
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    joined_df = keyed_df.join(Lookup(spans_df, ["key"]).hinted, "key", "left")
    return joined_df.select("row", F.coalesce("spans", F.array()).alias("spans"))


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``confidence`` of each PII match in the full text.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then kind. All rule matches
    are kept and may overlap each other. Learned identifiers and matches of the caller's `seeds` have the kind
    ``learned`` and never overlap another span.

    Null or empty texts have no spans. Duplicate rows each get their spans but do not increase pattern support.
    Ids may be null or duplicated. An existing ``spans`` column is overwritten and all other columns are
    preserved. Empty input produces empty output.
    """
    return unpack_row_struct(_with_spans(docs, seeds, settings), spans=F.col("spans"))


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace the spans that `find_pii` detects in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. Null texts, texts without spans and all other
    columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        redacted = map(
            _redact_text,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return unpack_row_struct(
        _with_spans(docs, seeds, settings), text=redact("row.text", "spans")
    )
