"""Tables that are bucketed once on write and can then be joined repeatedly without a shuffle.

Spark only tracks bucketing in its catalog. The files stay in the caller's folder and are
temporarily registered as an external table while they are being written or opened.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from lampboard.storage import files
from lampboard.storage.scratch import IterationState
from lampboard.storage.versions import VersionedFolder

_LAYOUT_FILE = "_buckets.json"
# Reads and writes share one table path, so glob characters can't be escaped for the reader only.
_GLOB_PATHS_OPTION = "__globPaths__"


class BucketedTable(VersionedFolder):
    """A bucketed Parquet table that is replaced in full and persists across sessions."""

    def replace(
        self, df: DataFrame, keys: Sequence[str], n_buckets: int, dealt: bool = False
    ) -> None:
        """Write ``df`` bucketed by ``keys``. ``dealt`` skips the shuffle for pre-partitioned input."""
        df = df if dealt else df.repartition(n_buckets, *keys)
        with self.new() as path, _temp_table_name(self.spark) as table_name:
            writer = df.write.bucketBy(n_buckets, *keys)
            writer = writer.sortBy(*keys).option(_GLOB_PATHS_OPTION, False)
            writer.saveAsTable(
                table_name, "parquet", path=files.absolute_path(self.spark, path)
            )
            layout = {
                "columns": df.schema.toDDL(),
                "keys": keys,
                "n_buckets": n_buckets,
            }
            files.write_text(
                self.spark, files.join(path, _LAYOUT_FILE), json.dumps(layout)
            )

    def read(self) -> DataFrame:
        """Read the current version with its bucketing metadata."""
        path = self.require_current()
        layout = json.loads(files.read_text(self.spark, files.join(path, _LAYOUT_FILE)))
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet"
                f" OPTIONS ({_GLOB_PATHS_OPTION} false)"
                f" CLUSTERED BY ({', '.join(layout['keys'])}) INTO {layout['n_buckets']} BUCKETS"
                " LOCATION :path",
                {"path": files.absolute_path(self.spark, path)},
            )
            return self.spark.table(table_name)


class BucketedIterationState(IterationState):
    """An ``IterationState`` for data already partitioned by ``key``, bucketed to avoid reshuffling."""

    def __init__(self, label: str, key: str, n_buckets: int):
        super().__init__(label)
        self._key = key
        self._n_buckets = n_buckets

    def _write(
        self, df: DataFrame, path: str, metrics: list[Column]
    ) -> tuple[DataFrame, dict]:
        table = BucketedTable(df.sparkSession, path)
        table.replace(df, [self._key], self._n_buckets, dealt=True)
        saved_df = table.read()
        return saved_df, saved_df.agg(*metrics).first().asDict() if metrics else {}


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"lampboard_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
