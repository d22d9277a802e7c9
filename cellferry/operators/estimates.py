"""Fast approximate statistics based on sketches and sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    rint,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from cellferry.functions.cells import has_cell_type
from cellferry.functions.numbers import (
    floor_div,
    proportional_bucket_index,
    sum_or_zero,
)
from cellferry.model import DAY_MS, PUT
from cellferry.operators.compare import union_with_side
from cellferry.operators.ordered import Lanes, total
from cellferry.operators.totals import compute_row_totals, with_cell_sizes
from cellferry.sources.files import materialize, stored_result

# Base-2 logarithms of the sketch sizes. The standard errors are about 0.8% and 0.6%.
_HLL_LG_SIZE = 14
_THETA_LG_SIZE = 15

# Probability that a sample-based estimate falls outside its stated tolerance.
_MISS_PROBABILITY = 1e-6


def estimate_daily_row_counts(cells: DataFrame) -> DataFrame:
    """Count stored cells and estimate distinct row keys with HyperLogLog, per family and day of ``ts``."""
    # Hash the keys first because sketches ignore empty byte strings.
    key_sketch = hll_sketch_agg(xxhash64("row_key"), _HLL_LG_SIZE)
    return cells.groupBy("family", floor_div(col("ts"), DAY_MS).alias("day_no")).agg(
        count("*").alias("stored_cells"),
        hll_sketch_estimate(key_sketch).alias("put_rows"),
    )


@stored_result
def sampled_split_points(cells: DataFrame, ranges: int, tolerance: float) -> DataFrame:
    """Estimate row keys that split the stored cells into equal ``ranges``, within a rank error of ``tolerance``.

    The sample size comes from the Dvoretzky-Kiefer-Wolfowitz inequality and is independent of table size.
    """
    sample_size = math.log(2 / _MISS_PROBABILITY) / (2 * tolerance**2)
    key_counts = materialize(
        _count_sampled_keys(cells, min(1.0, sample_size / max(cells.count(), 1)))
    )
    num_sampled = key_counts.agg(sum_or_zero("hits")).first()[0]
    bucketed = Lanes.cut(key_counts, ["row_key"], stored=True)
    first_split = proportional_bucket_index(col("smaller"), num_sampled, ranges) + 1
    last_split = least(
        proportional_bucket_index(col("smaller") + col("hits"), num_sampled, ranges),
        lit(ranges - 1),
    )
    split_keys = (
        bucketed.before(smaller=total(col("hits")))
        .result()
        .where(first_split <= last_split)
    )
    return split_keys.select(
        explode(sequence(first_split, last_split)).alias("cut_no"), "row_key"
    )


def estimate_row_size_quantiles(
    cells: DataFrame, permilles: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Estimate quantiles of bytes per row within each family, with a rank error of 1/accuracy."""
    quantiles = percentile_approx(
        "bytes", [permille / 1000 for permille in permilles], accuracy
    )
    family_quantiles = (
        compute_row_totals(with_cell_sizes(cells), "family")
        .groupBy("family")
        .agg(lit(list(permilles)).alias("permille"), quantiles.alias("row_bytes"))
    )
    return family_quantiles.select(
        "family", inline(arrays_zip("permille", "row_bytes"))
    )


def estimate_hot_rows(cells: DataFrame, share: float) -> DataFrame:
    """Find row keys with roughly ``share`` or more of the stored cells and estimate their cell counts.

    Every key with at least that share is returned, and none with less than half of it. The count
    error is at most ``share / 2`` of the table's cell count.
    """
    num_cells = cells.count()
    # Use the Hoeffding bound for the counts and the Chernoff bound to classify keys near the threshold.
    sample_size = math.log(2 / _MISS_PROBABILITY) * max(2 / share**2, 32 / share)
    fraction = min(1.0, sample_size / max(num_cells, 1))
    estimated_count = rint(col("hits") / fraction).cast("long").alias("stored_cells")
    key_counts = _count_sampled_keys(cells, fraction).select("row_key", estimated_count)
    return key_counts.where(col("stored_cells") >= 0.75 * share * num_cells)


def estimate_put_overlap(source: DataFrame, target: DataFrame) -> DataFrame:
    """Estimate each table's distinct Put count and their Jaccard similarity (``overlap``) per family.

    Only theta sketches are shuffled.
    """
    value = col("cell_value")
    put_hash = xxhash64("row_key", "qualifier", "ts", value.isNull(), value)

    def build_sketch(side: int) -> Column:
        return theta_sketch_agg(when(col("side") == side, put_hash), _THETA_LG_SIZE)

    puts = union_with_side(source=source, target=target).where(has_cell_type(PUT))
    intersection_size = theta_sketch_estimate(theta_intersection("source", "target"))
    union_size = theta_sketch_estimate(theta_union("source", "target", _THETA_LG_SIZE))
    return (
        puts.groupBy("family")
        .agg(build_sketch(0).alias("source"), build_sketch(1).alias("target"))
        .select(
            "family",
            theta_sketch_estimate("source").alias("source_puts"),
            theta_sketch_estimate("target").alias("target_puts"),
            least(intersection_size / union_size, lit(1.0)).alias("overlap"),
        )
    )


def _count_sampled_keys(cells: DataFrame, fraction: float) -> DataFrame:
    sample = cells.select("row_key").sample(fraction, seed=0)
    return sample.groupBy("row_key").agg(count("*").alias("hits"))
