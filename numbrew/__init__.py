"""numbrew: Spark-native jobs for line-oriented integer and key/value data.

The library reads landing tables of raw text lines (one row per line of an
uploaded file), validates and parses them into typed DataFrames, finds primes,
computes exact per-key sums, counts and means, generates reproducible synthetic
key/value data, and writes results through distributed text sinks.

Every function takes and returns DataFrames or Columns and leaves the session
configuration to the caller.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
