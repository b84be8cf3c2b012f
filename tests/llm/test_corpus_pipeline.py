import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, decontaminate, run
from offblock.llm import decontamination
from offblock.llm.svd import randomized_svd
from offblock.llm.tables import materialize
from tests.llm.corpus import (
    sort_rows,
    library_ids,
    generate_text,
    add_conflicting_columns,
)

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
ITEM = generate_text(500, 40)
LONG_TEXT = generate_text(501, 30_000)
# The email address is synthetic.
PII_TEXT = f"{generate_text(502, 30)} kim@example.org"
CLEAN_ROWS = [
    (n, generate_text(n, 5 + 9 * n, language), language, "web", 0)
    for n, language in enumerate(["north", "south"] * 8)
]
CLEAN_ROWS += [
    (20, LONG_TEXT, "north", None, None),
    (None, generate_text(503, 30), None, None, None),
]
# Rows that each stage is expected to drop, in stage order.
INJECTED_ROWS = [
    [
        (30, None, "north", "web", 0),
        (31, "", None, "web", 0),
        (32, "12 34 !!", "south", "web", 8),
    ],
    [
        CLEAN_ROWS[3],
        (40, *CLEAN_ROWS[5][1:]),
        (41, f"{LONG_TEXT} vor", "north", "web", 0),
    ],
    [
        (
            50,
            f"{generate_text(504, 200)} {ITEM} {generate_text(505, 90)}",
            "north",
            "web",
            0,
        )
    ],
    [],
]


def write_data_dir(data_dir, rows, items):
    documents = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    benchmark = pa.table(
        [range(len(items)), items],
        pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def planted_dir(tmp_path):
    return write_data_dir(
        tmp_path,
        sum(INJECTED_ROWS, [*CLEAN_ROWS, (60, PII_TEXT, "north", "web", 0)]),
        [ITEM, None],
    )


def test_each_stage_drops_exactly_its_injected_rows(spark, planted_dir):
    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{planted_dir}/documents.parquet")
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = [row.doc_id for row in docs_df.collect()]
    for (name, stage), dropped_rows in zip(STAGES, INJECTED_ROWS):
        docs_df = materialize(stage(spark, docs_df, planted_dir), name)
        for row in dropped_rows:
            expected_ids.remove(row[0])
        assert docs_df.dtypes == expected_dtypes
        assert sort_rows(docs_df.select("doc_id").collect()) == sort_rows(
            zip(expected_ids)
        ), name
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    texts = [row[:2] for row in CLEAN_ROWS] + [
        (60, PII_TEXT.replace("kim@example.org", "[EMAIL]"))
    ]
    encoded = [
        (doc_id, ids := library_ids(text), text, len(ids)) for doc_id, text in texts
    ]
    assert sort_rows(STAGES[-1][1](spark, docs_df, planted_dir).collect()) == sort_rows(
        encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = run(spark, write_data_dir(tmp_path, [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "text", "n_tokens"],
        0,
    )


def test_decontamination_fits_svd_on_all_documents(spark, tmp_path, monkeypatch):
    fit_row_counts = []

    def svd_spy(df, *args, **kwargs):
        fit_row_counts.append(df.count())
        return randomized_svd(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", "concat('vor ', id) AS text"
    )
    decontaminate(
        spark, docs_df, write_data_dir(tmp_path, [], [generate_text(500, 20)])
    )
    assert fit_row_counts == [120_001]
