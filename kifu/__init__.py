"""kifu: Go game-record analytics on Apache Spark.

Batch and Structured Streaming jobs that turn SGF game records (raw files,
zip archives, or an already-extracted game log) into per-dataset game-length
statistics and win shares, per event-time hour, compared with a saved batch
baseline, and forecast from running totals.

Subpackages:
  functions  column expressions (SGF parsing, paths, text formats, links)
  sources    readers and validators for the input tables
  operators  DataFrame -> DataFrame building blocks (stats, windows, joins)
  streaming  Structured Streaming sources, jobs, state and end-of-input flush
  plans      whole jobs that read tables from a folder and write results
"""

__version__ = "0.1.0"
