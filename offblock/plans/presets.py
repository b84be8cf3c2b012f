"""Threshold reports configured in the ``report_presets`` table, so adding a carrier needs no code change.

Legs are paired once per report kind, regardless of the number of presets.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.flags import reaches
from offblock.operators.legs import with_carrier
from offblock.operators.master import DEFAULT_MONTH
from offblock.operators.skew import Lookup
from offblock.plans.monthly import read_master
from offblock.plans.reports import EARLY_ARRIVALS, LATE_DEPARTURES, prepare_report_legs
from offblock.sources.report_store import (
    MONTH_COLUMN,
    OUTPUT_COLUMN,
    OutputGroup,
    ReportStore,
)
from offblock.sources.tables import read_table
from offblock.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

REPORT_KINDS = {"delay": LATE_DEPARTURES, "early": EARLY_ARRIVALS}


def read_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the presets that have a non-null carrier and a known report kind."""
    presets = with_carrier(read_table(spark, data_dir, "report_presets"))
    return presets.filter(
        F.col("carrier").isNotNull() & F.col("report_kind").isin(*REPORT_KINDS)
    )


def apply_presets(master: DataFrame, presets: DataFrame, report_kind: str) -> DataFrame:
    """Join paired legs to the `report_kind` presets on carrier, adding ``minutes`` and ``flagged``."""
    spec = REPORT_KINDS[report_kind]
    paired = spec.pairing(
        prepare_report_legs(master), F.col("carrier").isNotNull(), [MONTH_COLUMN]
    )
    thresholds = Lookup(
        presets.filter(F.col("report_kind") == report_kind), on=["carrier"]
    )
    return thresholds.join(paired, spread_by="id").withColumns(
        {
            "iata": F.col("carrier"),
            "minutes": F.col(spec.measure),
            "flagged": reaches(spec.measure, F.col("min_minutes")),
        }
    )


def preset_reports(
    spark: SparkSession, data_dir: str, *, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Apply every configured threshold to a month's legs, returning one row per preset and leg."""
    master = checkpoint_to_shared_dir(read_master(spark, data_dir, month))
    presets = read_presets(spark, data_dir)
    columns = [
        "preset_id",
        "id",
        "carrier",
        "flt_n_in",
        "sta",
        "flt_n_out",
        "std",
        "minutes",
        "flagged",
    ]
    return reduce(
        DataFrame.union,
        [apply_presets(master, presets, kind).select(columns) for kind in REPORT_KINDS],
    )


def publish_presets(
    master: DataFrame, presets: DataFrame, store: ReportStore
) -> DataFrame:
    """Write each distinct preset's report under its default name and return an inventory of the outputs."""
    master = checkpoint_to_shared_dir(master)
    output_groups = []
    for report_kind, spec in REPORT_KINDS.items():
        report_name = F.concat_ws(
            "_", F.lit(spec.prefix), "carrier", F.col("min_minutes").cast("string")
        )
        distinct_presets = (
            presets.filter(F.col("report_kind") == report_kind)
            .select(
                "carrier",
                "report_kind",
                "min_minutes",
                report_name.alias(OUTPUT_COLUMN),
            )
            .distinct()
        )
        # Safe to collect: one name per output folder, so the size depends on the presets, not the flight count.
        names = [
            row[OUTPUT_COLUMN]
            for row in distinct_presets.select(OUTPUT_COLUMN).collect()
        ]
        sort_order = [F.asc_nulls_last(column) for column in spec.sort_by]
        output_groups.append(
            OutputGroup(
                apply_presets(master, distinct_presets, report_kind),
                names,
                spec.layout,
                sort_order,
            )
        )
    store.replace(*output_groups)
    return store.inventory(
        [name for group in output_groups for name in group.names], ["flagged"]
    )


def preset_report_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = DEFAULT_MONTH,
    out: str | None = None,
    paths: bool = False
) -> DataFrame:
    """Publish each non-empty preset report to its own folder and list all configured reports.

    If `paths` is true, the result also includes each report's output path.
    """
    store = ReportStore(
        spark, resolve_output_dir(spark, out, "reports"), [month], series="presets"
    )
    inventory = publish_presets(
        read_master(spark, data_dir, month), read_presets(spark, data_dir), store
    )
    return inventory.withColumnRenamed(OUTPUT_COLUMN, "report_name").drop(
        MONTH_COLUMN, *([] if paths else ["path"])
    )
