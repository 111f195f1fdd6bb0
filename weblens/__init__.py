"""Web access-log analytics on Spark.

Reads raw Common Log Format lines, parses them into typed requests, audits and
repairs malformed records, and answers traffic and error questions with
built-in Spark DataFrame operations, in batch and as Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
