"""Estimate how migration load is distributed across servers, regions and hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    try_subtract,
    zeroifnull,
)

from cellferry.functions.cells import host_or_unknown
from cellferry.functions.numbers import floor_div, floor_to_multiple
from cellferry.functions.salt import salted
from cellferry.model import DAY_MS, HOUR_MS
from cellferry.operators.ranges import BOUNDS, RangeLookup
from cellferry.operators.salting import with_salted_keys
from cellferry.operators.selection import filter_time_range
from cellferry.operators.totals import (
    aggregate_with_empty_groups,
    compute_row_totals,
    volume_aggregates,
    with_cell_sizes,
)
from cellferry.operators.visibility import get_current_cells, standing_cells


def with_host(df: DataFrame, regions: DataFrame, output_col: str) -> DataFrame:
    """Add the host that serves each row's key as ``output_col``."""
    return RangeLookup(
        regions.select(host_or_unknown().alias(output_col), *BOUNDS)
    ).label(df)


def compute_transfer_matrix(
    cells: DataFrame, source_regions: DataFrame, target_regions: DataFrame
) -> DataFrame:
    """Compute the rows, cells and bytes that a default copy transfers per source and target host."""
    row_totals = compute_row_totals(get_current_cells(with_cell_sizes(cells)))
    row_totals = with_host(
        with_host(row_totals, source_regions, "source_host"),
        target_regions,
        "target_host",
    )
    return row_totals.groupBy("source_host", "target_host").agg(*volume_aggregates())


def compute_salt_distribution(
    cells: DataFrame, regions: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute the volume that a default copy writes per salt width (0 for none) and target region."""
    salted_rows = with_salted_keys(
        compute_row_totals(get_current_cells(with_cell_sizes(cells))), widths
    )
    rows_with_region = RangeLookup(regions.select("region_id", *BOUNDS)).label(
        salted_rows, "salted_key"
    )
    groups = regions.select(explode(lit(list(widths))).alias("salt_bytes"), "region_id")
    total_cells = F.sum("cells").over(Window.partitionBy("salt_bytes"))
    distribution = aggregate_with_empty_groups(
        rows_with_region, groups, *volume_aggregates()
    ).drop("bytes")
    return distribution.withColumn(
        "cell_share", zeroifnull(try_divide("cells", total_cells))
    )


def find_hourly_hotspots(
    edits: DataFrame,
    plain_regions: DataFrame,
    salted_regions: DataFrame,
    salt_bytes: int,
) -> DataFrame:
    """Return the hourly edit distribution and busiest region for a ``plain`` and a ``salted`` layout.

    Ties on edit count go to the first region in key order.
    """
    hour = floor_to_multiple(col("logged_ms"), HOUR_MS).alias("hour_ms")
    hourly_edits = edits.select("seq", "row_key", hour).distinct()
    hourly_edits = hourly_edits.withColumn(
        "salted_key", salted(col("row_key"), salt_bytes)
    )
    layouts = {
        "plain": (plain_regions, "row_key"),
        "salted": (salted_regions, "salted_key"),
    }
    for layout, (regions, key_col) in layouts.items():
        lookup = RangeLookup(
            regions.select("region_id", col("start_key").alias("start"), *BOUNDS)
        )
        matched_region = struct(lit(layout).alias("layout"), "region_id", "start")
        hourly_edits = (
            lookup.label(hourly_edits, key_col)
            .withColumn(layout, matched_region)
            .drop("region_id", "start")
        )
    region_counts = (
        hourly_edits.select("hour_ms", inline(array(*layouts)))
        .groupBy("hour_ms", "layout", "region_id", "start")
        .agg(count("*").alias("hits"))
    )
    return region_counts.groupBy("hour_ms", "layout").agg(
        F.sum("hits").alias("edits"),
        count("*").alias("regions_hit"),
        min_by("region_id", struct(-col("hits"), "start")).alias("top_region_id"),
        F.max("hits").alias("top_edits"),
    )


def find_hours_with_late_edits(edits: DataFrame, delay_ms: int) -> DataFrame:
    """Find the ``ts`` hours with edits that arrived after their copy ran, ``delay_ms`` after the hour ended."""
    hour_no = floor_div(col("ts"), HOUR_MS)
    # Compare hour numbers, because the end of an hour near the maximum ts would overflow.
    first_open_hour = floor_div(try_subtract("logged_ms", lit(delay_ms)), HOUR_MS)
    late_rows = (
        edits.where(hour_no < first_open_hour)
        .groupBy(hour_no.alias("hour_no"), "row_key")
        .agg(
            count_distinct("seq").alias("missed"), F.max("logged_ms").alias("logged_ms")
        )
    )
    return late_rows.groupBy("hour_no").agg(
        F.sum("missed").alias("missed"),
        count("*").alias("row_keys"),
        F.max("logged_ms").alias("last_logged_ms"),
    )


def forecast_volume(
    cells: DataFrame, start_ts: int, days: int, days_ahead: int
) -> DataFrame:
    """Forecast each family's daily bytes of deduplicated cells with a least-squares linear trend.

    The trend is fitted to ``days`` days starting at ``start_ts``; days without cells count as 0 bytes.
    """
    if days < 2 or days_ahead < 1:
        raise ValueError("a forecast needs two days to learn from and one to predict")
    deduplicated = standing_cells(
        with_cell_sizes(filter_time_range(cells, start_ts, start_ts + days * DAY_MS))
    )
    # Doubling the offset from the middle day keeps the sums integral, and empty days contribute nothing.
    offset = 2 * floor_div(col("ts") - start_ts, DAY_MS) - (days - 1)
    trends = deduplicated.groupBy("family").agg(
        (F.sum("bytes") / days).alias("mean"),
        (F.sum(offset * col("bytes")) / (days * (days**2 - 1) / 6)).alias("slope"),
    )
    day_no = explode(sequence(lit(days), lit(days + days_ahead - 1)))
    predicted = col("mean") + col("slope") * (col("day_no") - (days - 1) / 2)
    return trends.withColumn("day_no", day_no).select(
        "family",
        "day_no",
        greatest(predicted, lit(0.0)).alias("predicted_bytes"),
        "slope",
    )
