"""Builders for small test inputs. All flights, aircraft and messages in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from offblock.sources.tables import FIELD_POSITIONS, FIELDS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
NOON = datetime(2024, 3, 10, 12)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def movement(id="R1", ad="P", iata="DL", at=NOON, late=0, **fields) -> dict:
    """Build a raw leg record scheduled for `at` and delayed by `late` minutes; `late=None` means not yet flown."""
    defaults = {
        "id": id,
        "ad": ad,
        "iata": iata,
        "transport": "PASSEGGERI",
        "flt_type": "LINEA",
        "reg": "QA-AAAA",
        "model": "NB20",
        "mtow": "78",
        "seats": "180",
        "stand": "101",
        "flt_n": "0182",
        "origin": "QQQ" if ad == "A" else "XXX",
        "dest": "XXX" if ad == "A" else "QQQ",
        "std_1": f"{at:%d/%m/%Y}",
        "std_2": f"{at:%H:%M}",
        "atd": None if late is None else f"{at + minutes(late):%d/%m/%Y %H:%M:%S}",
    }
    return dict.fromkeys(FIELDS) | defaults | fields


def arrival(id="R1", at=NOON - minutes(120), **fields) -> dict:
    return movement(id, "A", at=at, **fields)


def departure(id="R1", **fields) -> dict:
    return movement(id, "P", **fields)


def message(
    msg_id: int, sent_at: datetime | None, leg: dict, msg_type="SET", received_at=None
) -> dict:
    envelope = {
        "msg_id": msg_id,
        "msg_type": msg_type,
        "sent_at": sent_at,
        "received_at": received_at or sent_at,
    }
    return envelope | leg


def make_movement_rows(legs) -> list[dict]:
    """Convert legs to rows of the movements table, assigning `src_order` in input order."""
    return [{"src_order": order} | leg for order, leg in enumerate(legs, 1)]


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from dictionaries or tuples."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def movements(spark: SparkSession, *legs: dict) -> DataFrame:
    return make_df(spark, make_movement_rows(legs), SCHEMAS["movements"])


def evaluate_columns(spark: SparkSession, rows, schema: str, *exprs: Column) -> list:
    """Evaluate expressions on each row in order, returning scalars for one expression or tuples for several."""
    collected = make_df(spark, rows, schema).select(*exprs).collect()
    return [row[0] if len(exprs) == 1 else tuple(row) for row in collected]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, as scalars for one column or tuples for several."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def header(width: int = 64) -> str:
    return "\t".join(f"c{position}" for position in range(width))


def export_line(leg: dict, width: int = 64) -> str:
    values_by_position = {
        position: leg[name] or "" for name, position in FIELD_POSITIONS.items()
    }
    return "\t".join(values_by_position.get(position, "") for position in range(width))


def write_export(path: Path, *lines: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(path)


def read_parquet_rows(path: str | Path) -> list[dict]:
    """Read all rows from a Parquet directory in file name order."""
    return [
        row
        for file in sorted(Path(path).glob("part-*"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def published(out: str | Path, month: int = 3) -> dict[str, Path]:
    """Map output names to directories for the month's last completed run. Assumes a single published series."""
    (manifest,) = Path(out, "_runs").glob(f"[!.]*-{month:02}.json")
    run_dir = Path(
        out, f"month_no={month}", f"run={json.loads(manifest.read_text())['published']}"
    )
    return {path.name.partition("=")[2]: path for path in sorted(run_dir.glob("*"))}
