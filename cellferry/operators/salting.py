"""Lookups and audits for salted tables, including rows that earlier copy jobs salted incorrectly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    nullifzero,
    struct,
    substring,
    when,
)

from cellferry.functions.numbers import sum_or_zero
from cellferry.functions.salt import (
    SALT_WIDTHS,
    validate_salt_width,
    has_logical_key,
    compute_salt,
    salted,
    strip_salt,
)
from cellferry.model import ROW_KEY_FIELDS
from cellferry.operators.skew import HotSpots, find_hot_keys, salted_lookup_join
from cellferry.operators.visibility import get_current_cells


def with_salted_keys(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit each row once per salt width, adding ``salt_bytes`` and ``salted_key``. Width 0 means unsalted."""
    key = col("row_key")
    variants = (
        struct(
            lit(width).alias("salt_bytes"),
            (salted(key, width) if width else key).alias("salted_key"),
        )
        for width in widths
    )
    return df.select("*", inline(array(*variants)))


def build_salted_key_map(
    cells: DataFrame, widths: Sequence[int] = SALT_WIDTHS
) -> DataFrame:
    """Map each distinct row key to its salted key for each width. Widths outside 1 to 4 are rejected."""
    for width in widths:
        validate_salt_width(width)
    return with_salted_keys(cells.select("row_key").distinct(), widths)


def audit_salts(cells: DataFrame, salt_bytes: int) -> DataFrame:
    """Validate the salt of each stored key and count the copies of its logical row.

    ``verdict`` is ``ok``, ``wrong_salt`` or ``too_short``. ``copies`` counts the stored keys with
    the same logical key, and ``writes`` counts the distinct writes to this stored key.
    """
    key = col("row_key")
    logical_key = col("logical_key")
    expected_salt = compute_salt(logical_key, salt_bytes)
    verdict = (
        when(logical_key.isNull(), "too_short")
        .when(substring(key, 1, salt_bytes) == expected_salt, "ok")
        .otherwise("wrong_salt")
    )
    # Each window partition has one row per salt of its logical key, regardless of the cell count.
    logical_key_window = Window.partitionBy(
        logical_key, when(logical_key.isNull(), key)
    )
    return (
        cells.groupBy("row_key")
        .agg(count_distinct("seq").alias("writes"))
        .withColumn(
            "logical_key",
            when(has_logical_key(key, salt_bytes), strip_salt(key, salt_bytes)),
        )
        .select(
            key,
            verdict.alias("verdict"),
            logical_key,
            expected_salt.alias("expected_salt"),
            nullifzero(count(logical_key).over(logical_key_window)).alias("copies"),
            "writes",
        )
    )


def look_up_salted_rows(
    requests: DataFrame, cells: DataFrame, salt_bytes: int
) -> DataFrame:
    """Look up each requested logical ``row_key`` as a client of the salted table would.

    Adds the number of current ``cells`` under the correct salt, their ``newest_ts``, and ``strays``:
    the number of incorrectly salted keys for the same row, which a client would not find.
    """
    key = col("row_key")
    cells = cells.drop("cell_value")
    logical_key = strip_salt(key, salt_bytes).alias("row_key")
    lookup_keys = requests.where(length(key) > 0).select(
        salted(key, salt_bytes).alias("row_key")
    )
    hot_spots = HotSpots.of(cells)
    matched_df = get_current_cells(
        salted_lookup_join(cells, lookup_keys.distinct(), hot_spots.rows, "left_semi"),
        hot=hot_spots,
    )
    has_wrong_salt = has_logical_key(key, salt_bytes) & (
        key != salted(logical_key, salt_bytes)
    )
    wrong_salt_keys = cells.where(has_wrong_salt).select(key).distinct()
    lookup_results = (
        matched_df.select(logical_key, "ts")
        .unionByName(
            wrong_salt_keys.select(logical_key, lit(1).alias("stray")),
            allowMissingColumns=True,
        )
        .groupBy("row_key")
        .agg(
            count("ts").alias("cells"),
            F.max("ts").alias("newest_ts"),
            sum_or_zero("stray").alias("strays"),
        )
    )
    (hot_request_keys,) = find_hot_keys(requests, ROW_KEY_FIELDS)
    return salted_lookup_join(
        requests, lookup_results, hot_request_keys, "left"
    ).fillna(0, ["cells", "strays"])
