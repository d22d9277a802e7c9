"""Validate copy command lines, individually or in batches, with the same column expressions."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    isnull,
    lit,
    nullifzero,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from cellferry.functions.salt import SALT_WIDTHS
from cellferry.plans.options import CopyOptions

OK = "ok"

# Options that take a value, mapped from command-line name to SQL data type.
_VALUE_OPTIONS = {
    "new.name": "string",
    "zk.quorum": "string",
    "peer.adr": "string",
    "startrow": "string",
    "stoprow": "string",
    "starttime": "bigint",
    "endtime": "bigint",
    "families": "string",
    "versions": "int",
    "salt.bytes": "int",
    "region.split": "int",
}

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def validate_command_lines(requests: DataFrame) -> DataFrame:
    """Replace each request's ``args`` with its validation result and parsed settings.

    Options have the form ``--name=value``, and the last occurrence wins; unknown arguments are ignored.
    The last argument names the source table. An invalid line has ``exit_code`` 1, a ``message`` and
    null settings. A valid line has a message only if there is a warning.
    """
    passthrough_cols = [name for name in requests.columns if name != "args"]
    parsed_options = struct(
        *(
            _option_values(name, data_type).alias(name)
            for name, data_type in _VALUE_OPTIONS.items()
        )
    )
    validated = requests.withColumn("_given", parsed_options).withColumn(
        "_refusal", _first_validation_error()
    )
    is_valid = col("_refusal").isNull()
    is_end_time_ignored = (
        _time_option("starttime").isNull() & _time_option("endtime").isNotNull()
    )
    warning = when(is_end_time_ignored, "--endtime is ignored without a --starttime")
    return validated.select(
        *passthrough_cols,
        coalesce("_refusal.verdict", lit(OK)).alias("verdict"),
        (~is_valid).cast("int").alias("exit_code"),
        coalesce("_refusal.message", warning).alias("message"),
        *(
            when(is_valid, value).alias(name)
            for name, value in _parse_settings().items()
        ),
    )


def to_copy_options(row: Row) -> CopyOptions:
    """Convert a valid row from :func:`validate_command_lines` to copy options."""
    return CopyOptions(
        start_row=bytes(row.start_row),
        stop_row=bytes(row.stop_row),
        start_ts=row.start_ts,
        end_ts=row.end_ts,
        families=row.families,
        versions=row.versions,
        all_cells=row.all_cells,
        salt_bytes=row.salt_bytes,
        region_split=row.region_split,
        ranged_files=row.ranged_files,
    )


def _first_validation_error() -> Column:
    source_table = try_element_at("args", lit(-1))
    numeric_values = (
        _given(name)
        for name, data_type in _VALUE_OPTIONS.items()
        if data_type != "string"
    )
    validation_rules = [
        (
            "usage",
            (zeroifnull(array_size("args")) == 0)
            | array_contains("args", "-h")
            | _has_flag("--h"),
            "no copy was asked for",
        ),
        (
            "bad_number",
            exists(concat(*numeric_values), isnull),
            "times must be whole numbers of 64 bits; versions, splits and salt bytes of 32 bits",
        ),
        (
            "bad_salt",
            exists(_given("salt.bytes"), lambda width: ~width.isin(*SALT_WIDTHS)),
            "--salt.bytes takes 1, 2, 3 or 4",
        ),
        (
            "no_target",
            coalesce(_last_option_value("new.name"), lit("")) == "",
            "--new.name must name the table to write",
        ),
        (
            "bad_time_range",
            zeroifnull(_last_option_value("starttime")) > _time_option("endtime"),
            "--starttime lies after --endtime",
        ),
        (
            "no_source",
            source_table.isNull() | source_table.startswith("--"),
            "the last argument must name the table to copy",
        ),
    ]
    return coalesce(
        *(
            when(
                is_violated,
                struct(lit(error_code).alias("verdict"), lit(message).alias("message")),
            )
            for error_code, is_violated, message in validation_rules
        )
    )


def _parse_settings() -> dict[str, Column]:
    versions = _last_option_value("versions")
    start_ts = _time_option("starttime")
    return {
        "source_table": try_element_at("args", lit(-1)),
        "target_table": _last_option_value("new.name"),
        "target_cluster": coalesce(
            _last_option_value("zk.quorum"), _last_option_value("peer.adr")
        ),
        "start_row": coalesce(_last_option_value("startrow"), lit("")).cast("binary"),
        "stop_row": coalesce(_last_option_value("stoprow"), lit("")).cast("binary"),
        "start_ts": start_ts,
        "end_ts": when(start_ts.isNotNull(), _time_option("endtime")),
        "families": _last_option_value("families"),
        "versions": when(versions >= 0, versions).otherwise(1),
        "all_cells": coalesce(_has_flag("--all.cells"), lit(False)),
        "salt_bytes": zeroifnull(_last_option_value("salt.bytes")),
        "region_split": greatest(_last_option_value("region.split"), lit(0)),
        "ranged_files": coalesce(_has_flag("--ranged.files"), lit(False)),
    }


def _option_values(name: str, data_type: str) -> Column:
    """Return all values passed for an option, in order, with null for any that isn't a valid ``data_type``."""
    prefix = f"--{name}="

    def parse_value(argument: Column) -> Column:
        text = substr(argument, lit(len(prefix) + 1))
        return (
            text
            if data_type == "string"
            else when(text.rlike(_WHOLE_NUMBER), text.try_cast(data_type))
        )

    return transform(
        F.filter("args", lambda argument: argument.startswith(prefix)), parse_value
    )


def _given(name: str) -> Column:
    return col(f"_given.`{name}`")


def _last_option_value(name: str) -> Column:
    return try_element_at(_given(name), lit(-1))


def _time_option(name: str) -> Column:
    """Return the value of a time option, treating 0 as unset."""
    return nullifzero(_last_option_value(name))


def _has_flag(prefix: str) -> Column:
    return exists("args", lambda argument: argument.startswith(prefix))
