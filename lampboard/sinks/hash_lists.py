"""Read and write hash lists as JSON arrays, the format collectors use for lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    from_json,
    lit,
    pmod,
    sort_array,
    to_json,
    xxhash64,
)

from lampboard.sinks.single_file import write_json_file
from lampboard.sources.json_files import ARRAY, read_json_file
from lampboard.storage import files

HASHES_PER_ARRAY = 10_000


def write_hash_lists(
    hashes: DataFrame, folder: str, per_array: int = HASHES_PER_ARRAY
) -> None:
    """Write distinct ``item_hash`` values to a new ``folder``, about ``per_array`` per line.

    Empty input is written as ``[]``.
    """
    n_hashes = hashes.count()
    if not n_hashes:
        files.write_text(
            hashes.sparkSession, files.join(folder, "part-00000.txt"), "[]\n"
        )
        return
    n_arrays = n_hashes // per_array + 1
    (
        hashes.groupBy(pmod(xxhash64("item_hash"), lit(n_arrays)))
        .agg(to_json(sort_array(collect_set("item_hash"))).alias("value"))
        .select("value")
        .write.text(folder)
    )


def read_hash_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read hashes from a file or folder with one JSON array per line."""
    return _explode_hashes(spark.read.text(files.literal(path)), "value")


def write_hash_file(hashes: DataFrame, path: str) -> None:
    """Write distinct ``item_hash`` values as one sorted JSON array to a new file at ``path``."""
    write_json_file(hashes, path, ARRAY, array("item_hash"), ["item_hash"])


def read_hash_file(spark: SparkSession, path: str) -> DataFrame:
    """Read hashes from a file containing a single JSON array of any size and formatting."""
    return _explode_hashes(read_json_file(spark, path, ARRAY), "content")


def _explode_hashes(df: DataFrame, json_column: str) -> DataFrame:
    hashes = from_json(json_column, "array<string>", {"mode": "FAILFAST"})
    return df.select(explode(hashes).alias("item_hash"))
