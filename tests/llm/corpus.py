"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

SYLLABLES = {
    "north": "sk vor tha gri und hja kol bry".split(),
    "south": "la mi no pe sa ci tu ión".split(),
    "east": "жа ку ли бо ще ня ры до".split(),
}

# Extra column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "word",
    "ids",
    "position",
    "node",
    "group",
    "size",
    "order",
    "count",
    "_salt",
    "_slice",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two,three.  four \n\n five\t'll  ",
    "a<|endoftext|>b <|endoftext|> c.<|endoftext|",
    "naïve  café  \u0085 x​ y\x1c z 　, ᠎ w",
    "日本語のテキスト、句読点。 हिन्दी शब्द, 🙂👍🏽 \U0001e290\U00011f04, İSTANBUL ẞ",
    "nul\0byte 12345 6.7,8 ...,,, �",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    columns = list(zip(*rows)) or [[]] * len(types)
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], pa.schema(types))
    )


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 60_000),
                *(generate_text(seed, 40) for seed in range(1, 9)),
            ]
        )
    )
    return [*rows, rows[4], (4, "another text"), (None, "no id"), (None, None)]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
