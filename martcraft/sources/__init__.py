"""Reading raw tables and storing derived ones."""

from martcraft.sources.raw import (
    RAW_TABLE_NAMES,
    InputSchemaError,
    RawTables,
    input_schema_check,
    load_churn_labels,
    load_raw_tables,
    read_whole,
    require_input_schema,
    table_path,
)
from martcraft.sources.store import TableStore, default_store_root, store_for

__all__ = [
    "RAW_TABLE_NAMES",
    "InputSchemaError",
    "RawTables",
    "TableStore",
    "default_store_root",
    "input_schema_check",
    "load_churn_labels",
    "load_raw_tables",
    "read_whole",
    "require_input_schema",
    "store_for",
    "table_path",
]
