"""Find a small set of key prefixes that covers a set of bad row keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    length,
    lit,
    sequence,
    substring,
    when,
)

from cellferry.functions.keys import common_prefix_length
from cellferry.functions.numbers import floor_div
from cellferry.operators.ordered import Lanes, running_max, running_min, total

_BLOCK_KEYS = 2048


def find_bad_key_prefixes(keys: DataFrame, max_keys: int) -> DataFrame:
    """Find the shortest prefixes that each match only bad keys, or at most ``max_keys`` keys in total.

    ``keys`` has one row per ``row_key``, with a ``bad`` flag. Each bad key is covered exactly once.
    A key with no such prefix, because it is a prefix of too many others, is reported as a ``single_key``.

    Keys that share a prefix are contiguous in sort order, so each key's prefix length can be derived
    from its neighbours. This takes one sort instead of a table scan per byte of prefix length.
    """
    key, is_bad = col("row_key"), col("bad")
    good_key = when(~is_bad, key)
    ordered = (
        Lanes.cut(keys, ["row_key"])
        .before(position=total(lit(1)), previous_good=running_max(good_key))
        .after(next_good=running_min(good_key))
        .result()
    )
    # Length of the longest prefix shared with any good key, or -1 if there are no good keys.
    shared_length = when(~is_bad, length(key)).otherwise(
        greatest(
            common_prefix_length(key, col("previous_good")),
            common_prefix_length(key, col("next_good")),
            lit(-1),
        )
    )
    keys_with_lengths = _with_oversized_prefix_length(
        ordered.select(key, is_bad, "position", shared_length.alias("mixed")), max_keys
    )
    prefix_length = least("mixed", "crowded") + 1
    return (
        keys_with_lengths.groupBy(
            substring(key, 1, prefix_length).alias("prefix"),
            (prefix_length > length(key)).alias("single_key"),
        )
        .agg(count("*").alias("row_keys"), count_if(is_bad).alias("bad_keys"))
        .where(col("bad_keys") > 0)
    )


def _with_oversized_prefix_length(keys: DataFrame, max_keys: int) -> DataFrame:
    """Add ``crowded``: the length of the key's longest prefix matching more than ``max_keys`` keys, or -1.

    Keys are partitioned into blocks of consecutive positions that overlap by ``max_keys`` on each side.
    """
    position = col("position")
    block_size = max(_BLOCK_KEYS, 8 * max_keys)
    block_ids = sequence(
        floor_div(position - max_keys, block_size),
        floor_div(position + max_keys, block_size),
    )
    block_window = Window.partitionBy("block").orderBy("position")
    return (
        keys.withColumn("block", explode(block_ids))
        .withColumn("run_end", lead("row_key", max_keys).over(block_window))
        .withColumn("run_prefix", common_prefix_length(col("row_key"), col("run_end")))
        .withColumn(
            "crowded", F.max("run_prefix").over(block_window.rowsBetween(-max_keys, 0))
        )
        .where(col("block") == floor_div(position, block_size))
        .select(*keys.columns, coalesce("crowded", lit(-1)).alias("crowded"))
    )
