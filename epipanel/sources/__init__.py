"""Sources and sinks: the report feed, reference tables, landed documents,
published CSV and JSON outputs, and durable versioned tables."""
from .store import CommittedTable, run_folder, shared_folder
from .tables import (FEED_COLUMNS, FEED_SCHEMA, bind_columns, read_baseline, read_feed_table,
                     read_report_feed, read_table, table_path)

__all__ = [
    
    "CommittedTable", "run_folder", "shared_folder", "FEED_COLUMNS", "FEED_SCHEMA",
    "bind_columns", "read_baseline", "read_feed_table", "read_report_feed", "read_table", "table_path",
]
