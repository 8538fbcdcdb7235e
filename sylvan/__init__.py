"""sylvan: Spark-native jobs for canopy coverage, securities ETL, corpus text
analysis, message-broker streams, and keyed set and sequence analyses.

Every public function takes and returns Spark DataFrames (or a streaming
query handle), so Catalyst plans each job end to end.  The caller owns the
SparkSession; :func:`sylvan.session.build_session` makes one with the settings
the jobs assume (UTC session time zone, adaptive execution).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
