"""linkrank: link-graph ranking on Spark DataFrames.

The package ranks the vertices of large directed graphs with fixed-iteration
damped link ranking that accounts for dangling vertices, and ships the reports,
text formats, generators and streaming jobs around it.

Layout:
  sources/    reading and writing tables, adjacency text and rank text
  functions/  Column expressions (number formatting, host names, the damped update)
  operators/  DataFrame -> DataFrame building blocks over edges and records
  plans/      the iterative ranking plan, with per-round snapshots and resume
  streaming/  Structured Streaming jobs over link-change and adjacency feeds
  jobs/       whole jobs over a data folder, one function per named job
"""

__version__ = "0.1.0"
