"""The landing zone, where a collector writes its downloads as Parquet tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from lampboard.errors import SchemaError
from lampboard.schemas import LANDING_SCHEMAS
from lampboard.session import apply_defaults, scale_shuffle_partitions
from lampboard.storage import files

# Input bytes processed per batch, which bounds the work lost when a job is interrupted.
BYTES_PER_BATCH = 2**38
# Default Parquet row group size. A row group can only be read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20
# Amount of compressed raw text that a task parses in about half a second.
_BYTES_PER_PARSING_TASK = 2**19


class LandingZone:
    """Reader for the ``LANDING_SCHEMAS`` tables, each a file or folder named ``<name>.parquet``.

    Creating an instance also tunes the Spark session, without overriding user-defined settings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        apply_defaults(spark)
        scale_shuffle_partitions(spark, self.size)

    def size(self, names: Iterable[str] = LANDING_SCHEMAS) -> int:
        """Return the total size in bytes of the given tables (all tables by default)."""
        return sum(files.get_size_bytes(self.spark, self.path(name)) for name in names)

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return files.join(self.folder, f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether table ``name`` exists in the landing zone."""
        return files.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema."""
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(
            files.literal(self.path(name))
        )

    def table_part(self, name: str, shard_index: int, n_shards: int) -> DataFrame:
        """Read one of ``n_shards`` shards of the table, assigning files by a hash of their name."""
        file_shard = pmod(xxhash64("_metadata.file_name"), lit(n_shards))
        return (
            self.table(name).filter(file_shard == shard_index)
            if n_shards > 1
            else self.table(name)
        )

    def raw_rows(self, name: str) -> DataFrame:
        """Read ``remote_rows`` or ``local_lines``, partitioned for parsing.

        Parsing is far more expensive than reading, so a table too small to be read in parallel is
        repartitioned first.
        """
        size_bytes = files.get_size_bytes(self.spark, self.path(name))
        n_partitions = min(
            size_bytes // _BYTES_PER_PARSING_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        if n_partitions > 1 and size_bytes < _ROW_GROUP_BYTES:
            return self.table(name).repartition(n_partitions, "row_ord")
        return self.table(name)

    def verified_table(self, name: str) -> DataFrame:
        """Read table ``name`` after validating that its files have exactly the declared columns."""
        stored_schema = self.spark.read.parquet(
            files.literal(self.path(name)), mergeSchema=True
        ).schema
        actual_fields = {field.simpleString() for field in stored_schema}
        expected_fields = {field.simpleString() for field in LANDING_SCHEMAS[name]}
        if actual_fields != expected_fields:
            raise SchemaError(
                f"{name} lacks {sorted(expected_fields - actual_fields)} and has {sorted(actual_fields - expected_fields)}"
            )
        return self.table(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read table ``name`` as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        return reader.parquet(
            files.join(files.literal(self.folder), f"{{{name}.parquet}}")
        )
