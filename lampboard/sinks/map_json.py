"""Read and write a hash map as JSON objects from hash to ``[type, id]``, preserving order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    left,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from lampboard.errors import MapFormatError
from lampboard.operators.hash_map import MAP_ORDER
from lampboard.operators.ordering import with_position
from lampboard.schemas import ITEM_KEY
from lampboard.sinks.single_file import write_json_file
from lampboard.sources.json_files import OBJECT
from lampboard.sources.map_documents import parse_map_file
from lampboard.sources.parsing import filter_unreadable
from lampboard.storage import files

ENTRIES_PER_OBJECT = 50_000


def write_map_json(
    entries: DataFrame,
    folder: str,
    order: Sequence[str] = MAP_ORDER,
    entries_per_object: int = ENTRIES_PER_OBJECT,
) -> None:
    """Write ``entries``, which must be unique by hash, to a new ``folder``, sorted by ``order``.

    A large map won't fit in one task's memory, so it is split into objects of up to
    ``entries_per_object`` entries. Each is written to its own ``first_entry=<position>`` partition.
    An empty map is written as ``{}``.
    """
    numbered = with_position(entries, order)
    if numbered.isEmpty():
        path = files.join(folder, "first_entry=0", "part-00000.txt")
        files.write_text(entries.sparkSession, path, "{}\n")
        return
    position = col("position")
    entry = struct("item_hash", array(*ITEM_KEY)).alias("entry")
    sorted_entries = sort_array(collect_list(struct(position, entry)))["entry"]
    (
        numbered.groupBy(
            (position - position % entries_per_object).alias("first_entry")
        )
        .agg(to_json(map_from_entries(sorted_entries)).alias("content"))
        .write.partitionBy("first_entry")
        .text(folder)
    )


def write_map_file(
    entries: DataFrame, path: str, order: Sequence[str] = MAP_ORDER
) -> None:
    """Write ``entries``, unique by hash, to a new file as one JSON object sorted by ``order``."""
    entry = create_map("item_hash", array(*ITEM_KEY))
    write_json_file(
        entries, path, OBJECT, entry, list(dict.fromkeys([*order, "item_hash"]))
    )


def read_map_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file or an exported folder as map entries with a zero-based ``ord``.

    Malformed input raises ``MapFormatError``, since continuing would persist an incomplete map.
    """
    parsed = parse_map_file(spark, path)
    invalid_row = (
        filter_unreadable(parsed, "pos").select("pos", left("raw", lit(200))).first()
    )
    if invalid_row:
        reason = (
            "is not a JSON object"
            if invalid_row.pos is None
            else "has an invalid entry"
        )
        raise MapFormatError(f"{path} {reason}: {invalid_row[1]!r}")
    return parsed.select(col("pos").alias("ord"), "item_hash", *ITEM_KEY)
