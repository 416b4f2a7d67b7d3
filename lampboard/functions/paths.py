"""Column expressions for the paths and URLs in a manifest."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    lit,
    size,
    split,
    try_element_at,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_STORAGE_PREFIX = re.compile(rf"(?:{_SCHEME}(?://[^/]*|(?=/)))?")


def is_url(path: Column) -> Column:
    """Return whether ``path`` has an http or https scheme (case-insensitive). Never null."""
    return coalesce(path.rlike(r"(?i)\Ahttps?:"), lit(False))


def normalise_path(path: Column) -> Column:
    """Collapse repeated slashes, ``.`` and ``..``. A relative path keeps its leading ``..``."""
    is_absolute = path.startswith("/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment != "..", array_append(acc, segment))
            .when(try_element_at(acc, lit(-1)) != "..", F.slice(acc, 1, size(acc) - 1))
            .when(is_absolute, acc)
            .otherwise(array_append(acc, segment))
        )

    def join_segments(segments: Column) -> Column:
        joined = array_join(segments, "/")
        return (
            when(is_absolute, concat(lit("/"), joined))
            .when(joined == "", ".")
            .otherwise(joined)
        )

    return aggregate(
        split(path, "/"), array().cast("array<string>"), apply_segment, join_segments
    )


def resolve_path(path: Column, base_dir: str) -> Column:
    """Resolve a relative ``path`` against ``base_dir`` and normalise it.

    URLs and ``scheme://`` URIs are returned unchanged, absolute paths ignore ``base_dir``, and null
    or empty paths return null. ``base_dir`` may be on a distributed file system.
    """
    storage_prefix = _STORAGE_PREFIX.match(base_dir).group()
    base_path = base_dir[len(storage_prefix) :] + "/" if base_dir else ""
    return (
        when(is_url(path) | path.rlike(rf"\A{_SCHEME}//"), path)
        .when(path.startswith("/"), normalise_path(path))
        .when(
            path != "",
            concat(lit(storage_prefix), normalise_path(concat(lit(base_path), path))),
        )
    )
