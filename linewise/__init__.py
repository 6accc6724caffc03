"""linewise: batch and streaming analytics for line-oriented text on Spark.

The library turns raw text lines (web access logs, space-separated sales
records, prose) and exported exam marks into typed tables and reports.
Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst plans it and the same code runs
on a laptop or a cluster.

Layout:

* ``linewise.functions`` -- column expressions (log grammar, sales fields,
  tokenisation and word folding, mark keys, UTC time buckets).
* ``linewise.sources`` -- readers with fixed schemas, text-folder scans,
  text and table sinks, and the shared scratch location.
* ``linewise.operators`` -- reusable relational building blocks: top-k,
  keep-one-per-key, global positions, skew-safe sessionisation, heavy
  hitters, materialisation of shared intermediates and PageRank.
* ``linewise.plans`` -- the queries as DataFrame functions, grouped by
  domain (``weblog``, ``sales``, ``words``, ``marks``).
* ``linewise.jobs`` -- runnable queries over a folder of raw tables, whole
  jobs with input and output locations, and reference SQL for the tests.
* ``linewise.streaming`` -- Structured Streaming versions of the jobs that
  must run continuously.

``python -m linewise`` runs the whole jobs and named queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "jobs", "streaming"]
