"""Parsing and deduplication of movement feed messages.

A ``SET`` carries a leg's full new state and a ``CANCEL`` deletes the leg. Messages can be late, out
of order or duplicated, so they are ordered only by the sender's timestamp and the message id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import null_to_false
from offblock.operators.legs import has_direction, to_legs
from offblock.operators.ranking import first_per_key
from offblock.sources.tables import read_table

SET = "SET"
CANCEL = "CANCEL"
LEG_KEY = ["id", "ad"]


def is_valid_message() -> Column:
    """Return whether a message, parsed as a leg, has a known type, a send timestamp, an id and a direction."""
    has_leg_key = F.col("id").isNotNull() & has_direction()
    return null_to_false(
        F.col("msg_type").isin(SET, CANCEL) & F.col("sent_at").isNotNull() & has_leg_key
    )


def is_set_message() -> Column:
    """Return whether the message type is ``SET``."""
    return F.col("msg_type") == SET


def message_sort_key() -> Column:
    """Return a sort key that orders messages from oldest to newest."""
    return F.struct("sent_at", "msg_id")


def parse_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse a batch or streaming feed as legs and keep the valid messages. Redeliveries are not deduplicated."""
    return to_legs(feed).filter(is_valid_message())


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid messages from the ``movement_feed`` table."""
    return parse_valid_messages(read_table(spark, data_dir, "movement_feed"))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each leg."""
    return first_per_key(messages, LEG_KEY, [F.desc("sent_at"), F.desc("msg_id")])
