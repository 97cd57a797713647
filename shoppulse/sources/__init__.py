"""Input tables: batch reads with pruned columns, and file-backed streams."""

from shoppulse.sources.tables import (
    APP_LOGS_SCHEMA,
    CHANGE_LOG_SCHEMA,
    read_table,
)

__all__ = ["APP_LOGS_SCHEMA", "CHANGE_LOG_SCHEMA", "read_table"]
