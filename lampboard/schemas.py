"""Declared schemas of the landed inputs and the published outputs."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
TIME = TimestampType()

# Chart and course ids overlap, so items need a composite key.
ITEM_KEY = ["item_type", "item_id"]
IDENTITY_COLUMNS = [*ITEM_KEY, "item_hash"]
CATALOG_COLUMNS = [*IDENTITY_COLUMNS, "level", "title"]
CATALOG_ORDER = ["src_ord", "row_ord"]
RESULT_COLUMNS = ["clear", "pg", "gr", "minbp"]

# Valid values of ``item_type``.
CHART, COURSE = "bms", "course"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ITEM_FIELDS = dict.fromkeys(ITEM_KEY, TEXT)
_RESULT_FIELDS = dict.fromkeys(RESULT_COLUMNS, INTEGER)

HASH_MAP_SCHEMA = _table(ord=INTEGER, item_hash=TEXT, **_ITEM_FIELDS)
RANKINGS_SCHEMA = _table(
    **_ITEM_FIELDS,
    player_id=INTEGER,
    player_name=TEXT,
    **_RESULT_FIELDS,
    num_notes=INTEGER,
)
MARKERS_SCHEMA = _table(**_ITEM_FIELDS, finished_at=TIME)

LANDING_SCHEMAS = {
    "table_manifest": _table(src_ord=INTEGER, name=TEXT, path=TEXT, is_dan=TEXT),
    "directory_pages": _table(page_no=INTEGER, content=TEXT),
    "remote_rows": _table(url=TEXT, row_ord=INTEGER, payload=TEXT),
    "local_lines": _table(path=TEXT, row_ord=INTEGER, header=TEXT, line=TEXT),
    "hash_map": HASH_MAP_SCHEMA,
    "map_documents": _table(doc_ord=INTEGER, content=TEXT),
    "hash_lookup": _table(item_hash=TEXT, **_ITEM_FIELDS),
    "api_rankings": _table(
        item_hash=TEXT,
        id=INTEGER,
        name=TEXT,
        **_RESULT_FIELDS,
        notes=INTEGER,
        fetched_at=TIME,
    ),
    "detail_rankings": _table(
        **_ITEM_FIELDS,
        id=INTEGER,
        name=TEXT,
        clear=TEXT,
        pg=INTEGER,
        gr=INTEGER,
        minbp=INTEGER,
        max_score=INTEGER,
        fetched_at=TIME,
    ),
    "cached_rankings": RANKINGS_SCHEMA,
    "completed_items": MARKERS_SCHEMA,
}

FEED_TABLES = ("api_rankings", "detail_rankings")
# The next crawl of each feed. Each row also has the number of the batch it arrived in.
INCOMING_TABLES = ("api_incoming", "detail_incoming")
LANDING_SCHEMAS |= {
    incoming: StructType([*LANDING_SCHEMAS[feed], StructField("batch_no", INTEGER)])
    for feed, incoming in zip(FEED_TABLES, INCOMING_TABLES, strict=True)
}

PUBLISHED_SCHEMAS = {
    "item": _table(**_ITEM_FIELDS, item_hash=TEXT, title=TEXT, num_notes=INTEGER),
    "player": _table(player_id=INTEGER, name=TEXT),
    "record": _table(**_ITEM_FIELDS, player_id=INTEGER, **_RESULT_FIELDS),
    "level": _table(**_ITEM_FIELDS, table_name=TEXT, level=TEXT),
    "dan": _table(player_id=INTEGER, dan_name=TEXT, dan=INTEGER),
}
