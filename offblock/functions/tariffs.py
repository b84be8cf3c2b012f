"""Carrier surcharge contract definitions and the expressions that compute their percentages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.functions.columns import ColumnOrName, as_column, null_to_false
from offblock.functions.vocabulary import FERRY


@dataclass(frozen=True)
class Ladder:
    """A rate defined by ``(minutes, percent)`` tiers. The highest tier whose threshold is exceeded applies."""

    steps: tuple[tuple[int, int], ...]

    def percent(self, minutes: ColumnOrName) -> Column:
        """Return the surcharge percentage, or 0 if no threshold is exceeded or `minutes` is null."""
        minutes = as_column(minutes)
        tier_rates = [
            F.when(minutes > threshold, percent)
            for threshold, percent in sorted(self.steps, reverse=True)
        ]
        return F.coalesce(*tier_rates, F.lit(0))


@dataclass(frozen=True)
class DaytimeTariff:
    """A flat surcharge for long delays with a daytime departure, reduced if either leg is a ferry flight."""

    above_minutes: int
    first_hour: int
    last_hour: int
    full_percent: int
    ferry_percent: int

    def in_hours(self, time: ColumnOrName) -> Column:
        """Return whether the time is non-null and within the tariff hours, including all of `last_hour`."""
        return null_to_false(F.hour(time).between(self.first_hour, self.last_hour))

    def percent(
        self, minutes: ColumnOrName, departure_time: ColumnOrName, is_ferry: Column
    ) -> Column:
        """Return the surcharge percentage, or 0 if no surcharge applies."""
        is_chargeable = (as_column(minutes) > self.above_minutes) & self.in_hours(
            departure_time
        )
        return F.when(
            is_chargeable,
            F.when(is_ferry, self.ferry_percent).otherwise(self.full_percent),
        ).otherwise(0)


# The three built-in contracts.
DL_DAYTIME = DaytimeTariff(
    above_minutes=180, first_hour=7, last_hour=21, full_percent=30, ferry_percent=15
)
UA_TURN_RATES = Ladder(((60, 15), (120, 25), (180, 50), (240, 100)))
IZ_SURCHARGES = Ladder(((90, 20), (120, 30), (180, 45)))
SURCHARGED_CARRIERS = ("DL", "UA", "IZ")


def has_ferry_leg(
    type_in: ColumnOrName = "flt_type_a", type_out: ColumnOrName = "flt_type_d"
) -> Column:
    """Return whether either leg of a rotation is a ferry flight. A null flight type counts as non-ferry."""
    return F.upper(type_in).eqNullSafe(FERRY) | F.upper(type_out).eqNullSafe(FERRY)


def format_rate(percent: Column) -> Column:
    """Format a percentage for reports, e.g. ``15%`` or ``0%``."""
    return F.concat(percent.cast("string"), F.lit("%"))


def format_surcharge(percent: Column) -> Column:
    """Format a percentage like `format_rate`, but return an empty string if no surcharge applies."""
    return F.when(percent > 0, format_rate(percent)).otherwise("")


def surcharge_percentages(has_arrival: Column) -> dict[str, Column]:
    """Return a rotation's ``pct_in`` and ``pct_out`` under its carrier's built-in contract, defaulting to 0.

    DL and UA surcharges apply only to complete rotations, so `has_arrival` indicates whether the
    departure has a matching arrival from the same carrier.
    """
    carrier = F.col("carrier")
    is_complete_dl = has_arrival & (carrier == "DL")
    is_complete_ua = has_arrival & (carrier == "UA")
    return {
        "pct_in": F.when(is_complete_ua, UA_TURN_RATES.percent("adv_in")).otherwise(0),
        "pct_out": F.when(
            is_complete_dl, DL_DAYTIME.percent("dly_real", "atd", has_ferry_leg())
        )
        .when(is_complete_ua, UA_TURN_RATES.percent("dly_wo_hndlg"))
        .when(carrier == "IZ", IZ_SURCHARGES.percent("dly_wo_hndlg"))
        .otherwise(0),
    }
