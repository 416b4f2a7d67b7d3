"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates lineage, and the data survives executor loss. Unlike a cached DataFrame,
the table also has a known size, which Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lampboard.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Subfolder of the shared checkpoint folder that holds everything this process writes there.
_PROCESS_SCRATCH_FOLDER = f"lampboard-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lampboard-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return files.join(
        _shared_folder(spark), _PROCESS_SCRATCH_FOLDER, f"{label}-{uuid.uuid4().hex}"
    )


def remove_process_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames that read from them become unusable."""
    files.remove(spark, files.join(_shared_folder(spark), _PROCESS_SCRATCH_FOLDER))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table so that it can be reused without recomputation."""
    return write_table(df, new_scratch_folder(df.sparkSession, label))


class IterationState:
    """The state table that an iterative job checkpoints between iterations.

    Only the latest iteration is retained, so disk usage doesn't grow with the iteration count.
    """

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def save(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Write the next iteration and return it with the ``metrics`` aggregated during the write."""
        spark = df.sparkSession
        previous_path, self._path = self._path, new_scratch_folder(spark, self._label)
        result = self._write(
            df, self._path, [metric.alias(name) for name, metric in metrics.items()]
        )
        if previous_path:
            files.remove(spark, previous_path)
        return result

    def _write(
        self, df: DataFrame, path: str, metrics: list[Column]
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        saved_df = write_table(
            df.observe(observation, *metrics) if metrics else df, path
        )
        return saved_df, observation.get if metrics else {}
