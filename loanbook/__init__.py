"""Credit-risk reporting on a retail loan book, as Spark DataFrame jobs.

The package builds the six reporting marts (disbursements, portfolio
snapshots, loan-loss reserves, first-payment default, vintage and roll
rate), the point-in-time and interval operators under them, and the risk
metrics, data-quality checks, incremental refreshes and streaming jobs on
top of them.

Layout:

* ``sources``   -- declared schemas, validated readers and table sinks
* ``functions`` -- column expressions: business rules and orderings
* ``operators`` -- reusable DataFrame operators (calendars, top-1 per group,
  as-of and interval joins, customer loan sequence)
* ``plans``     -- the marts, metrics, checks and batch jobs
* ``streaming`` -- Structured Streaming jobs over arriving rows
"""

from loanbook.config import ReportConfig

__all__ = ["ReportConfig"]
