"""Change entries of the shop database: dedupe, select, flatten and route.

An entry is one row of ``change_log``; a redelivered entry repeats the whole
row under the same ``entry_id``.  ``rows`` holds one JSON after-image per
changed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIVE_DATABASE = "mall_live"
ORDER_TABLES = ("order_info", "order_detail")


def unique_entries(change_log: DataFrame) -> DataFrame:
    """One row per ``entry_id`` (copies are identical)."""
    return change_log.dropDuplicates(["entry_id"])


def inserted_rows_of(tables: tuple[str, ...], database: str = LIVE_DATABASE) -> Column:
    """Row-data INSERT entries of ``database`` on any of ``tables``."""
    return ((F.col("database_name") == F.lit(database))
            & (F.col("entry_type") == F.lit("ROWDATA"))
            & (F.col("event_type") == F.lit("INSERT"))
            & F.col("table_name").isin(*tables))


def order_insert_entries(change_log: DataFrame, database: str = LIVE_DATABASE,
                         tables: tuple[str, ...] = ORDER_TABLES) -> DataFrame:
    """Distinct non-empty INSERT entries on the order tables.

    The filter runs before the dedupe, so only the kept entries are shuffled.
    """
    kept = change_log.where(inserted_rows_of(tables, database) & (F.size("rows") > 0))
    return unique_entries(kept)


def filter_order_changes(change_log: DataFrame) -> DataFrame:
    """entry_id, table_name, commit_ts, row_count of the kept order entries."""
    return (order_insert_entries(change_log)
            .select("entry_id", "table_name", "commit_ts", F.size("rows").alias("row_count")))


def flatten_rows(entries: DataFrame) -> DataFrame:
    """One row per element of ``rows`` with its 0-based ``row_no`` and text ``value``."""
    return entries.select("*", F.posexplode("rows").alias("row_no", "value")).drop("rows")


def flatten_change_rows(change_log: DataFrame) -> DataFrame:
    """Every row-data entry flattened, whatever its database, table or event type."""
    rowdata = unique_entries(change_log.where(F.col("entry_type") == F.lit("ROWDATA")))
    return flatten_rows(rowdata).select("entry_id", F.col("row_no").cast("int"), "database_name",
                                        "table_name", "event_type", "commit_ts", "value")


def route_order_changes(change_log: DataFrame) -> DataFrame:
    """entry_id, row_no, topic, value: each inserted order or line row, to its table's topic."""
    return (flatten_rows(order_insert_entries(change_log))
            .select("entry_id", F.col("row_no").cast("int"), F.col("table_name").alias("topic"), "value"))
