"""eventlens: customer-event analytics on Spark.

The package turns nested experience events, profile snapshots, a query history and two
template catalogs into the reports a marketing-analytics team runs every day:
registration attribution, active users, churn, identity activity, query audits and
template catalog maintenance.  Every operator is a DataFrame-in, DataFrame-out function
built from Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Modules:

* ``schemas``: declared nested schemas of the input tables.
* ``sources``: readers for those tables.
* ``functions``: Column builders (identity extraction, UTC clock, rule classifiers).
* ``operators``: reusable relational blocks (latest non-NULL value, key reconciliation,
  keyed upsert, connected components, rolling distinct counts).
* ``plans``: the analyses and table jobs.
* ``streaming``: Structured Streaming versions of the ingestion and live reports.
* ``jobs``: one runnable function per report, taking ``(spark, base_dir)``.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming", "jobs"]
