"""almanac: popularity, sales and rental-store analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   – typed readers (CSV with quarantine, Parquet tables), current-state views
                  of versioned fact tables and versioned table storage.
* ``functions`` – column expressions shared by the analyses (month arithmetic, exact rounding,
                  labels, text forms of values).
* ``operators`` – reusable DataFrame operators: column profiles, scalable global ranks,
                  top-n per group, histograms and densities, time-band joins, sessions.
* ``plans``     – the analyses over names, game sales and the rental store, plus the reports.
* ``streaming`` – Structured Streaming jobs that keep stored tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
