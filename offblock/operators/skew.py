"""Join strategies for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That does
not hold when one side has just been aggregated on the join key, which is the usual case here: rows are
joined to their id's months, their station's median or their aircraft's most common model.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from offblock.functions.columns import ColumnOrName, null_to_zero
from offblock.sources.workspace import checkpoint_to_shared_dir

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = ("spark.offblock.broadcastBytes", 32 * 2**20)
BLOOM_WORDS_CONF = ("spark.offblock.bloomWords", 2**22)
HOT_KEY_ROWS_CONF = ("spark.offblock.hotKeyRows", 100_000)

# The sample is sized so that a key at the hot key threshold appears about this many times.
_SAMPLES_PER_HOT_KEY = 100
# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# The Bloom filter sets this many bits per key, all in one word. Four keys per word give about 0.5% false positives.
_BLOOM_BITS, _BLOOM_KEYS_PER_WORD = 5, 4


def get_int_conf(df: DataFrame, name_and_default: tuple[str, int]) -> int:
    """Read an integer config value from the DataFrame's session."""
    name, default = name_and_default
    return int(df.sparkSession.conf.get(name, str(default)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return get_int_conf(df, ("spark.sql.shuffle.partitions", 200))


def get_sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLES_PER_HOT_KEY / get_int_conf(df, HOT_KEY_ROWS_CONF))


def find_hot_keys_in_sample(
    sample: DataFrame, keys: Sequence[ColumnOrName]
) -> list[int]:
    """Like `find_hot_keys`, but for data the caller has already sampled at `get_sample_fraction`."""
    threshold = get_int_conf(sample, HOT_KEY_ROWS_CONF) * get_sample_fraction(sample)
    hot_key_counts = (
        sample.groupBy(F.xxhash64(*keys).alias("key"))
        .count()
        .filter(F.col("count") >= threshold)
    )
    return [
        row.key
        for row in hot_key_counts.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    ]


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[int]:
    """Return the ``xxhash64`` hashes of the keys with too many rows for one task, estimated from a sample.

    Callers use this only to decide how work is partitioned, never to change a result.
    """
    return find_hot_keys_in_sample(df.sample(get_sample_fraction(df), seed=0), keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: list[int],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` table with few rows per key, salting the `hot_keys` returned by `find_hot_keys`.

    The rows of each hot key are distributed across all tasks by hashing `spread_by`, which must vary within
    the key, and that key's lookup rows are replicated for every salt value.
    """
    if not hot_keys:
        return df.join(lookup, list(on), how)
    is_hot = F.xxhash64(*on).isin(hot_keys)
    num_salts = 4 * get_shuffle_partitions(df)
    salted = df.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))).otherwise(0),
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides. Both inputs are read twice.

    The row pairs of a hot key are distributed over a square grid of tasks: each left row is replicated across one
    grid row, and each right row across one grid column.
    """
    key_hash = F.xxhash64(*on)
    threshold = get_int_conf(left, HOT_KEY_ROWS_CONF)
    tagged_keys = left.select(
        key_hash.alias("key"), F.lit(True).alias("is_left")
    ).union(right.select(key_hash, F.lit(False)))
    pair_counts = tagged_keys.groupBy("key").agg(
        (F.count_if("is_left") * 1.0 * F.count_if(~F.col("is_left"))).alias("pairs")
    )
    hot_keys = (
        pair_counts.filter(F.col("pairs") > threshold)
        .orderBy(F.desc("pairs"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return left.join(right, list(on))

    num_tasks = min(hot_keys[0].pairs / threshold, 4 * get_shuffle_partitions(left))
    grid_size = F.when(
        key_hash.isin([row.key for row in hot_keys]), math.ceil(math.sqrt(num_tasks))
    ).otherwise(1)

    def add_salts(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return df.withColumns(
            {
                hashed_axis: F.pmod(F.hash("*"), grid_size),
                replicated_axis: F.explode(F.sequence(F.lit(0), grid_size - 1)),
            }
        )

    grid_columns = ["_row", "_column"]
    return (
        add_salts(left, *grid_columns)
        .join(add_salts(right, *reversed(grid_columns)), [*on, *grid_columns])
        .drop(*grid_columns)
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(8 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
            size += null_to_zero(F.octet_length(F.col(field.name).cast("string")))
    return size


class Lookup:
    """A checkpointed table with few rows per key, with size statistics for choosing a join strategy.

    `metrics` are additional aggregates to observe in the same pass; their values are stored in `measured`.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column):
        observation = Observation()
        metrics |= {
            "rows": F.count("*"),
            "bytes": null_to_zero(F.sum(_estimate_row_bytes(table.schema))),
        }
        self.table = checkpoint_to_shared_dir(
            table.observe(observation, *[m.alias(name) for name, m in metrics.items()])
        )
        self.on = list(on)
        self.measured = observation.get

    @property
    def count(self) -> int:
        """The number of rows in the table."""
        return self.measured["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        return self.measured["bytes"] <= get_int_conf(self.table, BROADCAST_BYTES_CONF)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small."""
        return F.broadcast(self.table) if self.is_small else self.table

    def likely_matches(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Apply a Bloom filter to `df` without shuffling it, keeping all matching rows and a few false positives.

        The filter is a broadcast of at most ``spark.offblock.bloomWords`` 64-bit words. A table with far more keys
        than that only raises the false positive rate. ``left_anti`` returns the exact complement.
        """
        num_words = min(
            self.count // _BLOOM_KEYS_PER_WORD + 1, get_int_conf(df, BLOOM_WORDS_CONF)
        )
        word_index = F.pmod(F.xxhash64(*self.on), F.lit(num_words))
        bit_hash = F.hash(*self.on)
        # shiftleft uses only the lowest six bits of the shift amount.
        bits = [
            F.call_function("shiftleft", F.expr("1L"), F.shiftright(bit_hash, 6 * i))
            for i in range(_BLOOM_BITS)
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_filter = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, how)

    def join(
        self, df: DataFrame, spread_by: ColumnOrName, how: str = "inner"
    ) -> DataFrame:
        """Join `df`, as the left side, to the table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti``.

        A small table is broadcast. A large one uses `salted_join`, unless `df` is streaming.
        """
        if self.is_small or df.isStreaming:
            return df.join(self.hinted, self.on, how)
        return salted_join(
            df, self.table, self.on, find_hot_keys(df, self.on), spread_by, how
        )
