"""Table readers under fixed schemas, and the sinks that write tables."""

from riskbars.sources.sinks import append_table, materialize, publish_view, replace_table
from riskbars.sources.tables import read_optional, read_sectors_csv, read_table, table_path

__all__ = [
    "append_table", "materialize", "publish_view", "read_optional", "read_sectors_csv", "read_table", "replace_table",
    "table_path",
]
