"""An append-only, partitioned Parquet table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from lampboard.storage import files

_PREFIX, _DONE = "piece=", "_done"


class AppendOnlyTable:
    """A table where each write adds a ``piece=<number>-<label>`` partition and a commit marker.

    Partition discovery lets Spark read any number of partitions in one scan, pruning those that
    weren't requested or were only partially written. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema

    def append(self, df: DataFrame, label: str, *partition_by: str) -> str:
        """Write ``df`` as a new partition, subpartitioned by ``partition_by``, and return its name."""
        names = files.list_child_names(self._spark, self._folder)
        existing_numbers = (
            _parse_partition_number(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )
        piece = f"{max(existing_numbers, default=0) + 1:06d}-{label}"
        df.select(*self._schema.names).write.partitionBy(*partition_by).parquet(
            self.path(piece)
        )
        files.write_text(self._spark, files.join(self._folder, _DONE, piece))
        return piece

    def labels(self) -> dict[str, str]:
        """Map each committed partition to its label, oldest first."""
        committed_pieces = files.list_child_names(
            self._spark, files.join(self._folder, _DONE)
        )
        return {
            piece: piece.partition("-")[2]
            for piece in sorted(committed_pieces, key=_parse_partition_number)
        }

    def path(self, piece: str) -> str:
        """Return the path of the given partition."""
        return files.join(self._folder, _PREFIX + piece)

    def read(self, pieces: Iterable[str]) -> DataFrame:
        """Read the given partitions."""
        if not (pieces := list(pieces)):
            return self._spark.createDataFrame([], self._schema).limit(0)
        schema = StructType([*self._schema, StructField("piece", StringType())])
        df = self._spark.read.schema(schema).parquet(files.literal(self._folder))
        return df.filter(col("piece").isin(pieces)).select(*self._schema.names)


def _parse_partition_number(piece: str) -> int:
    return int(piece.partition("-")[0])
