"""Write a single file of any size, for consumers that can't read a folder of part files."""

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, regexp_replace, struct, to_json, when

from lampboard.storage import files


def write_single_file(
    lines: DataFrame, path: str, head: str = "", tail: str = ""
) -> None:
    """Write ``head``, the single string column of ``lines`` and ``tail`` to a new file at ``path``.

    Each line ends with a line feed, and sort order is preserved. Tasks write part files in
    parallel, which are then concatenated as bytes, so no task holds the whole file in memory. The
    file is renamed to ``path`` only once it is complete.
    """
    spark = lines.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_dir = posixpath.join(
        posixpath.dirname(path), f"_fragments-{uuid.uuid4().hex}"
    )
    try:
        lines.write.text(staging_dir, compression="none")
        part_files = (
            name
            for name in files.list_child_names(spark, staging_dir)
            if name.startswith("part-")
        )
        file_names = ["head", *sorted(part_files, key=_part_file_sort_key), "tail"]
        files.write_text(spark, files.join(staging_dir, "head"), head)
        files.write_text(spark, files.join(staging_dir, "tail"), tail)
        merged_path = files.join(staging_dir, "whole")
        files.concatenate(
            spark, [files.join(staging_dir, name) for name in file_names], merged_path
        )
        files.rename(spark, merged_path, path)
    finally:
        files.remove(spark, staging_dir)


def write_json_file(
    df: DataFrame, path: str, brackets: str, singleton: Column, order: Sequence[str]
) -> None:
    """Write one JSON object or array with a member per row, sorted by the unique key ``order``.

    ``singleton`` is a single-element map or array holding the row's member. Each member is written
    on its own line, with a leading comma on all but the first, so tasks can write independently.
    """
    sort_key = struct(*order)
    separator = when(sort_key == df.agg(F.min(sort_key)).scalar(), " ").otherwise(",")
    line = concat(separator, regexp_replace(to_json(singleton), r"\A.|.\z", ""))
    write_single_file(
        df.orderBy(*order).select(line), path, *(f"{bracket}\n" for bracket in brackets)
    )


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()))
