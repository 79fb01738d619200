"""civicmart: survey, population and economic statistics joined into one
analysis table per geography, built with Spark DataFrames.

Layout:
  sources/    readers for stored tables, payload bodies and CSV exports
  functions/  column expressions (rounding, strict casts, text formatting)
  sinks/      Parquet table store with atomic replace and keyed appends
  operators/  survey, staging, geography and indicator operators
  plans/      whole jobs: the trust mart, its run history and exports
  streaming/  Structured Streaming versions of the summary and staging jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
