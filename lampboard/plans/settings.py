"""Configuration for a pipeline run."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import SparkSession

from lampboard.analytics.fetches import MIN_COMPLETE_PERCENT
from lampboard.errors import InputError
from lampboard.functions.results import CLEAR_LABELS
from lampboard.schemas import PUBLISHED_SCHEMAS
from lampboard.sources.landing import LandingZone
from lampboard.storage import files
from lampboard.storage.scratch import new_scratch_folder


@dataclass(frozen=True)
class RunSettings:
    """Input paths, state locations and parsing options for a run.

    Attributes:
        landing: Folder containing the landed Parquet tables.
        manifest: Path to the list of difficulty tables, as a CSV file or a landed table.
        hash_map: Path to the persisted map that the run reads and replaces; see ``StoredMap.at``.
        work: Folder for checkpoints of completed stages.
        seed_map: Read-only initial map, used while ``hash_map`` is an empty folder.
        strict: Fail on an invalid source or a passed non-integer grade instead of skipping it.
        base: Overrides the base folder for relative paths in the manifest.
        payload_keys: Maps catalog columns to payload keys in remote tables, where they differ.
        headers: Maps catalog columns to headers in local tables, where they differ.
        clear_labels: The detail feed's clear labels, ordered from worst to best.
        batches: Number of sequential batches to split the feed files into. An interruption loses
            at most one batch. By default, it is derived from the size of the feeds.
        output_headers: For each published table, maps columns to the headers that downstream
            consumers expect, where they differ.
        least_percent: A refresh quarantines a fetch with fewer players than this percentage of
            the board's largest earlier fetch.
    """

    landing: str
    manifest: str
    hash_map: str
    work: str
    seed_map: str | None = None
    strict: bool = True
    base: str | None = None
    payload_keys: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)
    clear_labels: Sequence[str] = CLEAR_LABELS
    batches: int | None = None
    output_headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    least_percent: int = MIN_COMPLETE_PERCENT

    def __post_init__(self):
        if not 0 <= self.least_percent <= 100:
            raise InputError(
                f"least_percent must be from 0 to 100, not {self.least_percent}"
            )
        if self.batches is not None and self.batches < 1:
            raise InputError(f"batches must be at least 1, not {self.batches}")
        for table, headers in self.output_headers.items():
            columns = (
                PUBLISHED_SCHEMAS[table].names if table in PUBLISHED_SCHEMAS else []
            )
            unique_headers = {
                headers.get(column, column).lower() for column in columns
            } - {""}
            if not set(headers) <= set(columns) or len(unique_headers) < len(columns):
                raise InputError(
                    f"{table} can't be published under the headers {dict(headers)}"
                )

    @classmethod
    def from_file(cls, path: str) -> "RunSettings":
        """Load settings from a local JSON file whose keys match the attribute names."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (TypeError, json.JSONDecodeError) as error:
            raise InputError(
                f"{path} is not a valid parameter file: {error}"
            ) from error

    @classmethod
    def ad_hoc(cls, spark: SparkSession, landing: str, **overrides) -> "RunSettings":
        """Create non-strict settings that use the landed manifest and map and write only to scratch."""
        landing_zone = LandingZone(spark, landing)
        scratch_folder = new_scratch_folder(spark, "run")
        settings = cls(
            landing=landing_zone.folder,
            manifest=landing_zone.path("table_manifest"),
            hash_map=files.join(scratch_folder, "hash_map"),
            work=files.join(scratch_folder, "work"),
            seed_map=landing_zone.path("hash_map"),
            strict=False,
        )
        return replace(settings, **overrides)
