"""Carrier report definitions: the legs, charges and flags that apply to each contract.

Reports are immutable. ``report.build(master)`` returns a report's rows, and `offblock.plans.publishing` writes
any list of reports together. Thresholds only set flags; they never filter out rows.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from offblock.functions import delays, flags, tariffs
from offblock.functions.text import cleaned
from offblock.operators.layout import (
    conform_to_schema,
    require_columns,
    parse_time_columns,
)
from offblock.operators.legs import is_arrival, is_departure, with_measures
from offblock.operators.master import EXTRAS_COLUMN, MASTER_COLUMNS
from offblock.operators.rotations import (
    arrivals_with_any_departure,
    departures_with_any_arrival,
    own_rotations,
)
from offblock.operators.skew import Lookup
from offblock.sources.report_store import MONTH_COLUMN

REQUIRED_COLUMNS = tuple(
    name for name in MASTER_COLUMNS if name not in ("seats", "dly_real", "atot")
)

# Output column layouts of the reports delivered to carriers.
_AIRCRAFT_COLUMNS = (
    "id",
    "transport_a",
    "transport_d",
    "flt_type_a",
    "flt_type_d",
    "reg",
    "model",
    "mtow",
    "stand",
)
_INBOUND_COLUMNS = (
    *_AIRCRAFT_COLUMNS,
    "iata",
    "origin",
    "dest",
    "flt_n_in",
    "sta",
    "ata",
)
_DELAY_SLOT_COLUMNS = ("dly_1", "dly_1_t", "dly_2", "dly_2_t")
_ROTATION_COLUMNS = (
    *_INBOUND_COLUMNS,
    "flt_n_out",
    "std",
    "atd",
    "dly_real",
    *_DELAY_SLOT_COLUMNS,
)
DELAY_LAYOUT = (*_ROTATION_COLUMNS, "dly_wo_hndlg", "flagged")
EARLY_LAYOUT = (
    *_INBOUND_COLUMNS,
    "adv_in",
    "flt_n_out",
    "std",
    "atd",
    *_DELAY_SLOT_COLUMNS,
    "flagged",
)
_TURN_RATE_FLAGS = ("flag_rate_in", "flag_rate_out", "flag_dly_1", "flag_dly_2")
_TURN_RATE_LAYOUT = (
    *_AIRCRAFT_COLUMNS,
    "origin",
    "dest",
    "iata_in",
    "flt_in",
    "sta",
    "ata",
    "adv_in",
    "iata_out",
    "flt_out",
    "std",
    "atd",
    "dly_real",
    "dly_wo_hndlg",
    *_DELAY_SLOT_COLUMNS,
    "turn_rate_in",
    "turn_rate_out",
    "info_required",
    *_TURN_RATE_FLAGS,
)

# Takes the legs, a carrier predicate and the scope columns; see `offblock.operators.rotations`.
Pairing = Callable[[DataFrame, Column, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Report:
    """Definition of one carrier's report. `findings` returns the derived columns added to the output of `pairing`.

    If `keeps_extras` is set, the master's extra columns are passed through, placed before the flag columns.
    """

    name: str
    carriers: tuple[str, ...]
    pairing: Pairing
    findings: Callable[[], dict[str, Column]]
    layout: tuple[str, ...]
    flags: tuple[str, ...] = ("flagged",)
    sort_by: tuple[str, ...] = ("std", "id")
    required: tuple[str, ...] = REQUIRED_COLUMNS
    keeps_extras: bool = False

    def build(
        self, master: DataFrame, handling_codes: Collection[int] = delays.HANDLING_CODES
    ) -> DataFrame:
        """Build the sorted report from any table with the master columns; raise `KeyError` if required ones are missing."""
        legs = prepare_report_legs(
            conform_master_schema(require_columns(master, self.required)),
            handling_codes,
        )
        return (
            self.assess(pair_report_legs(legs, [self]))
            .orderBy(*self.order())
            .select(*self.columns(legs))
        )

    def columns(self, df: DataFrame) -> list[Column]:
        """Return the report's output columns for `df`."""
        output_columns = [F.col(name) for name in self.layout]
        if self.keeps_extras and EXTRAS_COLUMN in df.columns:
            extra_names = [
                name
                for name in df.schema[EXTRAS_COLUMN].dataType.names
                if name not in self.layout
            ]
            insert_at = len(output_columns) - len(self.flags)
            output_columns[insert_at:insert_at] = [
                F.col(EXTRAS_COLUMN)[name].alias(name) for name in extra_names
            ]
        return output_columns

    def terms(self) -> str:
        """Return a hash of the rules that determine the report's rows, such as its carriers, thresholds and rates."""
        rules = (
            self.carriers,
            self.pairing.__name__,
            self.findings(),
            self.layout,
            self.sort_by,
            self.keeps_extras,
        )
        # Spark renumbers lambda variables each time an expression is built, so strip the suffixes for a stable hash.
        return hashlib.sha256(
            re.sub(r"\b([xyz])_\d+", r"\1", repr(rules)).encode()
        ).hexdigest()

    def assess(self, paired_legs: DataFrame) -> DataFrame:
        """This report's rows of a pairing, which may also hold other carriers, with its findings."""
        carrier_legs = paired_legs.filter(F.col("carrier").isin(*self.carriers))
        return carrier_legs.withColumns({"iata": F.col("carrier"), **self.findings()})

    def order(self) -> list[Column]:
        """Return the report's sort expressions: by scheduled time, nulls last."""
        return [F.asc_nulls_last(name) for name in self.sort_by]


def with_extras(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Move the given columns into the extras struct, for reports that pass through caller-supplied columns."""
    quoted_columns = [
        F.col("`" + name.replace("`", "``") + "`") for name in column_names
    ]
    return (
        df.withColumn(EXTRAS_COLUMN, F.struct(*quoted_columns)).drop(*column_names)
        if column_names
        else df
    )


def conform_master_schema(master: DataFrame) -> DataFrame:
    """Conform an external table to the master schema: add missing columns, parse times and normalize directions."""
    auxiliary_columns = ("src_order", MONTH_COLUMN, EXTRAS_COLUMN)
    master = with_extras(
        master,
        [
            name
            for name in master.columns
            if name not in (*MASTER_COLUMNS, *auxiliary_columns)
        ],
    )
    retained_columns = [name for name in auxiliary_columns if name in master.columns]
    master = parse_time_columns(
        conform_to_schema(master, [*MASTER_COLUMNS, *retained_columns]), ["std", "atd"]
    )
    if "src_order" not in retained_columns:
        master = master.withColumn("src_order", F.struct(*MASTER_COLUMNS))
    if not isinstance(master.schema["dly_real"].dataType, NumericType):
        master = master.withColumn("dly_real", delays.delay("std", "atd"))
    return master.withColumn("ad", cleaned("ad"))


def prepare_report_legs(
    master: DataFrame, handling_codes: Collection[int] = delays.HANDLING_CODES
) -> DataFrame:
    """Recompute the measures of each master row, preserving the original delay as ``dly_recorded``."""
    return with_measures(
        master.withColumnRenamed("dly_real", "dly_recorded"), handling_codes
    )


def _is_report_carrier(reports: Sequence[Report]) -> Column:
    return F.col("carrier").isin(
        sorted({carrier for report in reports for carrier in report.carriers})
    )


def prefilter_legs_for_pairing(legs: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Prefilter the legs to a superset of those that `pair_report_legs` needs for these reports.

    When the matching leg may belong to any carrier, a preliminary job collects the ids to pair, so that legs with
    other ids are neither sorted nor shuffled. Missing ids must be null, as in a stored master.
    """
    (pairing,) = {report.pairing for report in reports}
    direction_filter = {
        departures_with_any_arrival: is_departure,
        arrivals_with_any_departure: is_arrival,
    }.get(pairing)
    if not direction_filter:
        return legs
    return Lookup(
        legs.filter(direction_filter() & _is_report_carrier(reports)).select("id"),
        on=["id"],
    ).likely_matches(legs)


def pair_report_legs(legs: DataFrame, reports: Sequence[Report]) -> DataFrame:
    """Pair legs in a single pass for reports that share a pairing function. Each month is paired separately."""
    (pairing,) = {report.pairing for report in reports}
    return pairing(
        legs,
        _is_report_carrier(reports),
        [MONTH_COLUMN] if MONTH_COLUMN in legs.columns else [],
    )


def _every_departure(
    legs: DataFrame, chosen: Column, scope: Sequence[str]
) -> DataFrame:
    """Return the departures matching `chosen` with their recorded delay, without pairing or deduplicating them."""
    return legs.filter(is_departure() & chosen).withColumn(
        "dly_real", F.col("dly_recorded")
    )


def daytime_report(
    name: str = "Delays_DELTA",
    carrier: str = "DL",
    tariff: tariffs.DaytimeTariff = tariffs.DL_DAYTIME,
) -> Report:
    """Define a report of complete rotations that surcharges daytime departures with a long gross delay."""

    def derive_columns() -> dict[str, Column]:
        percent = tariff.percent("dly_real", "atd", tariffs.has_ferry_leg())
        return {"surcharge": tariffs.format_surcharge(percent), "flagged": percent > 0}

    return Report(
        name,
        (_carrier_code(carrier),),
        own_rotations,
        derive_columns,
        (*_ROTATION_COLUMNS, "surcharge", "flagged"),
    )


def gross_delay_report(
    name: str = "Delays_ETHIAD",
    carriers: Sequence[str] = ("EY", "ETIHAD", "ETHIAD"),
    min_minutes: int = 60,
) -> Report:
    """Define a report of all departures under any of a carrier's aliases, flagged by gross delay."""
    return Report(
        name,
        tuple(map(_carrier_code, carriers)),
        _every_departure,
        lambda: {"flagged": flags.reaches("dly_real", min_minutes)},
        (*MASTER_COLUMNS, "flagged"),
        sort_by=("std", "src_order"),
        required=("ad", "iata", "std", "atd"),
        keeps_extras=True,
    )


def turn_rate_report(
    name: str = "Delays_UNITED",
    carrier: str = "UA",
    ladder: tariffs.Ladder = tariffs.UA_TURN_RATES,
    flagged_codes: Collection[int] = delays.HANDLING_CODES,
) -> Report:
    """Define a report of complete rotations that rates early arrival and net delay and validates the coded minutes."""

    def derive_columns() -> dict[str, Column]:
        inbound_rate = ladder.percent("adv_in")
        outbound_rate = ladder.percent("dly_wo_hndlg")
        return {
            "iata_in": F.col("carrier_in"),
            "flt_in": F.col("flt_n_in"),
            "iata_out": F.col("carrier_out"),
            "flt_out": F.col("flt_n_out"),
            "turn_rate_in": tariffs.format_rate(inbound_rate),
            "turn_rate_out": tariffs.format_rate(outbound_rate),
            "info_required": delays.info_required("dly_real", delays.coded_minutes()),
            "flag_rate_in": inbound_rate > 0,
            "flag_rate_out": outbound_rate > 0,
            "flag_dly_1": flags.looks_like_handling("dly_1", flagged_codes),
            "flag_dly_2": flags.looks_like_handling("dly_2", flagged_codes),
        }

    return Report(
        name,
        (_carrier_code(carrier),),
        own_rotations,
        derive_columns,
        _TURN_RATE_LAYOUT,
        _TURN_RATE_FLAGS,
    )


def tiered_report(
    name: str = "Delays_ARKIA",
    carrier: str = "IZ",
    ladder: tariffs.Ladder = tariffs.IZ_SURCHARGES,
) -> Report:
    """Define a report of departures and their matching arrivals, if any, with a tiered surcharge on net delay."""

    def derive_columns() -> dict[str, Column]:
        percent = ladder.percent("dly_wo_hndlg")
        return {"surcharge": tariffs.format_surcharge(percent), "flagged": percent > 0}

    layout = (*_ROTATION_COLUMNS, "dly_wo_hndlg", "surcharge", "flagged")
    return Report(
        name,
        (_carrier_code(carrier),),
        departures_with_any_arrival,
        derive_columns,
        layout,
    )


@dataclass(frozen=True)
class ThresholdReportKind:
    """A report template for any carrier that flags legs whose `measure` meets a threshold."""

    prefix: str
    pairing: Pairing
    measure: str
    layout: tuple[str, ...]
    sort_by: tuple[str, ...]

    def report(self, carrier: str, min_minutes: int, name: str | None = None) -> Report:
        """Create the report for one carrier. The default name has the form ``Delays_CZ_120``."""
        carrier = _carrier_code(carrier)
        return Report(
            name or f"{self.prefix}_{carrier}_{int(min_minutes)}",
            (carrier,),
            self.pairing,
            lambda: {"flagged": flags.reaches(self.measure, min_minutes)},
            self.layout,
            sort_by=self.sort_by,
        )


def _carrier_code(text: str) -> str:
    return text.strip().upper()


LATE_DEPARTURES = ThresholdReportKind(
    "Delays", departures_with_any_arrival, "dly_wo_hndlg", DELAY_LAYOUT, ("std", "id")
)
EARLY_ARRIVALS = ThresholdReportKind(
    "Early", arrivals_with_any_departure, "adv_in", EARLY_LAYOUT, ("sta", "id")
)

# Reports in the monthly run, in build order. The names match those that
# carriers already receive, including the misspellings.
DELAY_THRESHOLDS = (
    ("3U", 60, "Delays_SICHUAN"),
    ("CZ", 120, "Delays_CHINA_SOUTHERN"),
    ("MU", 120, "Delays_CHINA_EASTERN"),
)
EARLY_THRESHOLDS = (
    ("AR", 120, "Advance_AEROLINAS_ARGENTINAS"),
    ("CI", 60, "Advance_CHINA_AIRLINES"),
)
DEFAULT_SUITE = (
    daytime_report(),
    gross_delay_report(),
    turn_rate_report(),
    tiered_report(),
    *[LATE_DEPARTURES.report(*report_args) for report_args in DELAY_THRESHOLDS],
    *[EARLY_ARRIVALS.report(*report_args) for report_args in EARLY_THRESHOLDS],
)
