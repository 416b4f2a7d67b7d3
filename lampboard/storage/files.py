"""File operations on any supported file system, using the Hadoop FileSystem API."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_BUFFER_BYTES = 2**20


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the full URI of ``path``, in the same format as ``_metadata.file_path``."""
    return _locate(spark, absolute_path(spark, path))[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file, or False if no file system supports the path."""
    try:
        fs, hadoop_path = _locate(spark, path)
    except (Py4JJavaError, IllegalArgumentException):
        return False
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if it doesn't exist."""
    fs, hadoop_path = _locate(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails if ``path`` exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def concatenate(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Concatenate ``sources``, which this job wrote to the same folder, into a new file ``target``.

    File systems with native concat, such as HDFS, merge the blocks without copying data and remove
    the sources. On other file systems the data is streamed through a small buffer.
    """
    fs, target_path = _locate(spark, target)
    source_paths = [
        _locate(spark, source)[1] for source in sources if get_size_bytes(spark, source)
    ]
    supports_concat = fs.hasPathCapability(target_path, "fs.capability.paths.concat")
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(target_path, False)) as output_stream:
        for source_path in [] if supports_concat else source_paths:
            with closing(fs.open(source_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _BUFFER_BYTES)
    if supports_concat and source_paths:
        java_paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, _HADOOP_PATH_CLASS), len(source_paths)
        )
        java_paths[:] = source_paths
        fs.concat(target_path, java_paths)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file created by the current job to its final name."""
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders created by the current job."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
