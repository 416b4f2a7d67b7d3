"""Versioned storage that persists the hash map between runs."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lampboard.operators.hash_map import MAP_ORDER
from lampboard.schemas import HASH_MAP_SCHEMA
from lampboard.sinks.map_json import read_map_json, write_map_file, write_map_json
from lampboard.storage import files
from lampboard.storage.versions import VersionedFolder

_PARQUET, _JSON = ".parquet", ".json"
_AS_PARQUET = "map.parquet"
_AS_JSON = "map.json"
_AS_PARTS = "map.parts"


class StoredMap(VersionedFolder):
    """A versioned hash map, stored as Parquet or in the JSON interchange format.

    Until the first version is written, reads fall back to ``seed``, or to an empty map if there is
    none. A seed is a JSON file, a Parquet table or another versioned folder. New versions of a JSON
    map keep its layout (single file or part files); all other maps are written as Parquet.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: str | None = None):
        super().__init__(spark, folder)
        self.seed = seed and str(seed).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, path: str, seed: str | None = None) -> "StoredMap":
        """Open the map at ``path``: a versioned folder, or a ``.json`` or ``.parquet`` seed.

        A seed is never overwritten. New versions are written to ``<path>.versions``, where later
        runs configured with the same path pick them up.
        """
        path = str(path).rstrip("/")
        if path.endswith((_PARQUET, _JSON)):
            return cls(spark, f"{path}.versions", seed=path)
        return cls(spark, path, seed)

    def location(self) -> str | None:
        """Return the path of the current entries."""
        version = self.current()
        if version is None:
            if self.seed is None or self.seed.endswith((_PARQUET, _JSON)):
                return self.seed
            return StoredMap(self.spark, self.seed).location() or self.seed
        candidate_paths = (
            files.join(version, name) for name in (_AS_PARQUET, _AS_JSON, _AS_PARTS)
        )
        return next(path for path in candidate_paths if files.exists(self.spark, path))

    def read(self) -> DataFrame:
        """Read the current entries. A seed may have duplicate hashes; see ``deduplicate_entries``."""
        location = self.location()
        if location is None:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in HASH_MAP_SCHEMA
            )
            return self.spark.range(0).select(*null_columns)
        if location.endswith(_PARQUET):
            return self.spark.read.schema(HASH_MAP_SCHEMA).parquet(
                files.literal(location)
            )
        if location.endswith(_AS_PARTS):
            part_paths = json.loads(files.read_text(self.spark, location))
            return self.spark.read.schema(HASH_MAP_SCHEMA).parquet(
                *map(files.literal, part_paths)
            )
        return read_map_json(self.spark, location)

    def write(self, entries: DataFrame, version: str) -> None:
        """Write ``entries`` (one row per hash) to a ``version`` folder allocated by ``new``."""
        location = self.location() or _PARQUET
        if location.endswith((_PARQUET, _AS_PARTS)):
            entries.select(*HASH_MAP_SCHEMA.names).write.parquet(
                files.join(version, _AS_PARQUET)
            )
        elif files.is_file(self.spark, location):
            write_map_file(entries, files.join(version, _AS_JSON))
        else:
            write_map_json(entries, files.join(version, _AS_JSON))

    def replace(self, entries: DataFrame) -> None:
        """Write ``entries`` as a new version, which becomes current once fully written."""
        with self.new() as version:
            self.write(entries, version)

    def replace_by_parts(self, folders: Sequence[str]) -> None:
        """Commit a version that references the Parquet ``folders`` in place. Do not delete them."""
        with self.new() as version:
            files.write_text(
                self.spark, files.join(version, _AS_PARTS), json.dumps(folders)
            )

    def replace_by_json(
        self,
        entries: DataFrame,
        order: Sequence[str] = MAP_ORDER,
        single_file: bool = False,
    ) -> None:
        """Like ``replace``, but write JSON with the entries sorted by ``order``."""
        write_fn = write_map_file if single_file else write_map_json
        with self.new() as version:
            write_fn(entries, files.join(version, _AS_JSON), order)
