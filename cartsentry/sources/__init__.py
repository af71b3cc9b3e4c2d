"""Source tables: expected schemas, reading, validation and committed table storage."""

from cartsentry.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, SchemaError, check_sources, schema_report
from cartsentry.sources.reader import Sources, read_table
from cartsentry.sources.store import BucketedTable, TableStore

__all__ = [
    "BucketedTable", "SOURCE_SCHEMAS", "SOURCE_TABLES", "SchemaError", "Sources", "TableStore", "check_sources",
    "read_table", "schema_report",
]
