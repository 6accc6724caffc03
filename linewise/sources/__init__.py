"""Sources and sinks: fixed-schema tables, text folders, Parquet outputs."""

from linewise.sources import sinks, storage, tables

__all__ = ["sinks", "storage", "tables"]
