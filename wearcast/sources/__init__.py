"""Sources and sinks: declared-schema readers, the required-column guard, report writers."""

from wearcast.sources.tables import (
    EVENT_TABLES,
    MAINTENANCE_TABLES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    TIMED_TABLES,
    MissingColumnsError,
    load_maintenance_tables,
    missing_columns,
    read_table,
    read_tables,
    require_columns,
)

__all__ = [
    "EVENT_TABLES",
    "MAINTENANCE_TABLES",
    "REQUIRED_COLUMNS",
    "SCHEMAS",
    "TIMED_TABLES",
    "MissingColumnsError",
    "load_maintenance_tables",
    "missing_columns",
    "read_table",
    "read_tables",
    "require_columns",
]
