"""Configuration for a copy job."""

from collections.abc import Mapping
from dataclasses import dataclass

from cellferry.functions.salt import validate_salt_width
from cellferry.sources.layouts import Layout


@dataclass(frozen=True)
class CopyOptions:
    """Source filters and transformations for a copy job. Invalid values raise ``ValueError``.

    Attributes:
        start_row: Inclusive start row key; empty for no bound.
        stop_row: Exclusive stop row key; empty for no bound.
        start_ts: Inclusive start timestamp, in epoch milliseconds.
        end_ts: Exclusive end timestamp.
        families: Comma-separated families, each ``name`` or ``name:new_name``; ``None`` for all.
            Names are used verbatim, including whitespace.
        versions: Number of latest versions to copy per column; ``ALL_VERSIONS`` for the full history.
        all_cells: Also copy delete markers and the cells that they hide.
        salt_bytes: Number of salt bytes, 1 to 4, to prepend to each row key; 0 for none.
        region_split: Split points per source region in a shaped copy; 0 or less disables splitting.
        ranged_files: Range-partition the output files by family and key, which adds a shuffle.
    """

    start_row: bytes = b""
    stop_row: bytes = b""
    start_ts: int | None = None
    end_ts: int | None = None
    families: str | None = None
    versions: int = 1
    all_cells: bool = False
    salt_bytes: int = 0
    region_split: int = 0
    ranged_files: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.start_row, bytes) or not isinstance(
            self.stop_row, bytes
        ):
            raise ValueError("row keys are bytes; encode text first")
        if (
            self.start_ts is not None
            and self.end_ts is not None
            and self.start_ts > self.end_ts
        ):
            raise ValueError(
                f"the start time {self.start_ts} lies after the end time {self.end_ts}"
            )
        if self.versions < 0:
            raise ValueError(f"the number of versions can't be {self.versions}")
        if self.salt_bytes != 0:
            validate_salt_width(self.salt_bytes)

    @property
    def layout(self) -> Layout:
        return Layout(ranged=self.ranged_files)

    @property
    def target_families(self) -> list[str] | None:
        """The families to write, or ``None`` for all."""
        return self.source_families and [
            self.renames.get(family, family) for family in self.source_families
        ]

    @property
    def source_families(self) -> list[str] | None:
        """The families to read, or ``None`` for all."""
        if self.families is None:
            return None
        return list(dict.fromkeys(source for source, _, _ in self._family_entries))

    @property
    def renames(self) -> Mapping[str, str]:
        """Mapping of source family to new name. If a family is renamed twice, the last entry wins."""
        return {
            source: new_name
            for source, separator, new_name in self._family_entries
            if separator
        }

    @property
    def merges_families(self) -> bool:
        """Whether multiple source families map to the same target family."""
        target_names = self.target_families or []
        return len(set(target_names)) < len(target_names)

    @property
    def _family_entries(self) -> list[tuple[str, str, str]]:
        return [entry.partition(":") for entry in (self.families or "").split(",")]
