"""Append-only output directories made up of numbered, atomically published parts.

Nothing is overwritten, so a failed or retried job can't corrupt data that is already visible to readers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellferry.sources.files import Draft, Location

PART = "part"


def list_part_numbers(output_dir: Location, holding: str = "") -> list[int]:
    """List published part numbers in ascending order, optionally only for parts containing ``holding``."""
    names = output_dir.names(f"{PART}=*/{holding}".rstrip("/"))
    return sorted(
        int(name.partition("/")[0].removeprefix(f"{PART}=")) for name in names
    )


def get_part_location(output_dir: Location, part_number: int) -> Location:
    """Return the location of the given part, whether or not it exists."""
    return output_dir / f"{PART}={part_number:06d}"


def list_parts(output_dir: Location, holding: str = "") -> list[Location]:
    """Return the locations of the parts listed by :func:`list_part_numbers`."""
    return [
        get_part_location(output_dir, part_number)
        for part_number in list_part_numbers(output_dir, holding)
    ]


def next_part_location(output_dir: Location) -> Location:
    """Return the location for the next part."""
    return get_part_location(
        output_dir, max(list_part_numbers(output_dir), default=-1) + 1
    )


@dataclass(frozen=True)
class OutputVersion:
    """The output version written by one run: its directory and a DataFrame that reads from it."""

    folder: Location
    rows: DataFrame


def publish(
    df: DataFrame, output_dir: Location, partition_by: Sequence[str] = ()
) -> OutputVersion:
    """Write ``df`` as the latest version of an output, leaving earlier versions unchanged."""
    target = next_part_location(output_dir)
    with Draft(output_dir) as draft:
        df.write.partitionBy(*partition_by).parquet(draft.folder.path)
        draft.publish(target)
    return OutputVersion(
        target, df.sparkSession.read.schema(df.schema).parquet(target.path)
    )


def read_latest(output_dir: Location) -> DataFrame:
    """Read the latest version of an output written by :func:`publish`."""
    parts = list_parts(output_dir)
    if not parts:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    return output_dir.spark.read.parquet(parts[-1].path)
