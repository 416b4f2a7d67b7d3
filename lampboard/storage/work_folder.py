"""The work folder in which a job run checkpoints its completed stages."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lampboard.errors import WorkFolderError
from lampboard.storage import files
from lampboard.storage.scratch import new_scratch_folder, write_table
from lampboard.storage.versions import VersionedTable

log = logging.getLogger(__name__)

_PARAMETERS_FILE = "_parameters.json"


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint of the input file paths of ``df``, for use as a stage parameter."""
    paths = sorted(df.inputFiles()) or [str(df.semanticHash())]
    return f"{paths[0]} ({hashlib.sha256(json.dumps(paths).encode()).hexdigest()[:12]})"


class WorkFolder:
    """Storage for the completed stages and auxiliary tables of one run.

    Restarting a job with the same folder resumes that run. Use a new folder to pick up changed
    inputs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "WorkFolder":
        """Return a new work folder in the cluster's shared checkpoint folder."""
        return cls(spark, new_scratch_folder(spark, "work"))

    def path(self, *names: str) -> str:
        """Return a path inside the work folder."""
        return files.join(self.folder, *names)

    def table(self, name: str) -> VersionedTable:
        """Return the stage or auxiliary table called ``name``."""
        return VersionedTable(self.spark, self.path(name))

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        parameters: Mapping[str, object] | None = None,
        validate: Callable[[DataFrame], None] = lambda df: None,
    ) -> DataFrame:
        """Return the output of stage ``name``, building and storing it if not already completed.

        Args:
            name: Name of the stage within the work folder.
            build: Returns the stage's DataFrame.
            parameters: Values the output depends on. A stage built with other values is rejected.
            validate: Raises if the stored output is invalid. A new stage is then left uncommitted,
                so the next attempt rebuilds it from the corrected inputs.
        """
        table = self.table(name)
        expected_params = parameters and json.dumps(
            parameters, sort_keys=True, default=str
        )
        if committed_path := table.current():
            stored_params = expected_params and files.read_text(
                self.spark, files.join(committed_path, _PARAMETERS_FILE)
            )
            if stored_params != expected_params:
                raise WorkFolderError(
                    f"{self.folder} belongs to a run with {stored_params}, not {expected_params}"
                )
            log.info("Reusing the stage %s", name)
            df = table.read()
            validate(df)
            return df
        log.info("Building the stage %s", name)
        with table.new() as path:
            df = write_table(build(), path)
            validate(df)
            if expected_params:
                files.write_text(
                    self.spark, files.join(path, _PARAMETERS_FILE), expected_params
                )
        return df
