"""The named jobs: each takes ``(spark, base)`` and returns a DataFrame."""
