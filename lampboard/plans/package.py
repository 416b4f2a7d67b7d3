"""Package a release for distribution as five single-file CSV tables and one JSON map file."""

import json
from collections import ChainMap
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, crc32, lit

from lampboard.errors import PackageError
from lampboard.functions.csv_text import format_csv_record
from lampboard.operators.hash_map import (
    MAP_ORDER,
    renumber_entries,
    deduplicate_entries,
)
from lampboard.operators.joins import union_all
from lampboard.parallel import run_concurrently
from lampboard.plans.stored_map import StoredMap
from lampboard.plans.warehouse import Release, note_headers
from lampboard.schemas import ITEM_KEY, PUBLISHED_SCHEMAS
from lampboard.sinks.csv_tables import write_csv_file
from lampboard.sinks.map_json import read_map_json, write_map_file
from lampboard.storage import files
from lampboard.storage.versions import VersionedFolder

MAP_FILE = "hash_map.json"
_INVENTORY_FILE = "_inventory.json"


class ReleasePackage(Release):
    """A release stored as one file per table, plus its map and an inventory."""

    @property
    def map_file(self) -> str:
        """The path of the map file, which a later run can use as its ``seed_map``."""
        return files.join(self.path, MAP_FILE)

    def location(self, name: str) -> str:
        return files.join(self.path, f"{name}.csv")

    def measure(self) -> DataFrame:
        """Read the six files and compute an inventory of their current contents."""
        readers = [partial(self.table, name) for name in PUBLISHED_SCHEMAS]
        readers.append(partial(read_map_json, self.spark, self.map_file))
        *tables, entries = run_concurrently(self.spark, readers)
        return build_inventory(
            dict(zip(PUBLISHED_SCHEMAS, tables, strict=True)), entries
        )

    def verify(self) -> None:
        """Raise ``PackageError`` if the files don't match the stored inventory."""
        expected = json.loads(
            files.read_text(self.spark, files.join(self.path, _INVENTORY_FILE))
        )
        actual = _collect_inventory_by_file(self.measure())
        if mismatched := [
            name for name in actual if actual[name] != expected.get(name)
        ]:
            raise PackageError(
                f"{self.path} differs from its inventory in {', '.join(mismatched)}"
            )


def package_release(
    release: Release, stored_map: StoredMap, output_path: str
) -> ReleasePackage:
    """Write ``release``, with its headers, and the map as a new version of ``output_path``.

    The previous package stays current until all files are fully written. The inventory is computed
    from the input rows, so ``verify`` detects corruption from the write as well as later copies.
    """
    spark = release.spark
    entries = renumber_entries(deduplicate_entries(stored_map.read()), MAP_ORDER)
    with VersionedFolder(spark, output_path).new() as path:
        package = ReleasePackage(spark, path)

        def write_table(name: str) -> dict[str, dict]:
            df = release.as_published(name)
            file_path = package.location(name)
            return {
                f"{name}.csv": write_csv_file(df, file_path, *_inventory_aggregates())
            }

        def write_map() -> dict[str, dict]:
            write_map_file(entries, package.map_file)
            return _collect_inventory_by_file(build_inventory({}, entries))

        table_writers = (partial(write_table, name) for name in PUBLISHED_SCHEMAS)
        inventory = ChainMap(*run_concurrently(spark, [*table_writers, write_map]))
        inventory_json = json.dumps(dict(sorted(inventory.items())), indent=2)
        files.write_text(spark, files.join(path, _INVENTORY_FILE), inventory_json)
        note_headers(spark, path, release.headers)
    return package


def build_inventory(tables: Mapping[str, DataFrame], entries: DataFrame) -> DataFrame:
    """Return ``n_records`` and a ``checksum`` per ``file_name``, both 0 for an empty file.

    The checksum is the sum of every record's CRC-32, modulo 2**32, so a table's row order doesn't
    matter. The map's order does: an entry's record consists of its position, hash, type and id.
    """
    records_by_file = {
        f"{name}.csv": df.select(format_csv_record(map(col, df.columns)))
        for name, df in tables.items()
    }
    records_by_file[MAP_FILE] = entries.select(
        concat_ws(",", "ord", "item_hash", *ITEM_KEY)
    )
    return union_all(
        df.toDF("record").select(lit(name).alias("file_name"), *_inventory_aggregates())
        for name, df in records_by_file.items()
    )


def _inventory_aggregates() -> list[Column]:
    """Return the ``n_records`` and ``checksum`` aggregates over the ``record`` column."""
    # Sum as a decimal, since a long could overflow beyond two billion records.
    crc_sum = F.sum(crc32(col("record").cast("binary")).cast("decimal(20, 0)"))
    checksum = (coalesce(crc_sum, lit(0)) % 2**32).cast("long")
    return [count("*").alias("n_records"), checksum.alias("checksum")]


def _collect_inventory_by_file(inventory_df: DataFrame) -> dict[str, dict]:
    rows = sorted(inventory_df.collect())
    return {
        name: {"n_records": n_records, "checksum": checksum}
        for name, n_records, checksum in rows
    }
