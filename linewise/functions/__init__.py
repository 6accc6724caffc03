"""Column expressions: the per-row logic of every job, as Spark built-ins."""

from linewise.functions import logline, marks, salesline, text, timebuckets

__all__ = ["logline", "marks", "salesline", "text", "timebuckets"]
