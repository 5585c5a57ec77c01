"""stratus: daily weather-station analytics on Apache Spark.

The package decodes fixed-width station archives, normalises the long, legacy
and wide observation layouts into one long table, computes calendar-day and
calendar-month temperature baselines, flags anomalies in history and in live
readings (batch or Structured Streaming), builds the combined daily table with
its CSV export, and serves reporting views and data-quality checks.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
