"""An archive of every record ever published, including those of players no longer in the feeds."""

from pyspark.sql import DataFrame

from lampboard.operators.records import deduplicate_records, upsert_records
from lampboard.storage.versions import VersionedTable


def archive_records(archive: VersionedTable, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into ``archive`` and return the merged table with an ``action`` column.

    The previous version stays current until the merged version is fully written.
    """
    source = deduplicate_records(records)
    target = archive.read() if archive.current() else source.limit(0)
    return archive.replace(upsert_records(target, source))
