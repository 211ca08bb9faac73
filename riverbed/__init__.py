"""riverbed: batch and streaming data jobs on Spark.

The package turns raw exports, files and landed broker messages into cleaned
tables, star schemas, incremental facts, data-quality reports and analytics.
Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, so Catalyst sees one declarative plan per job.

Layout:
  sources/    table loading, file formats, catalog registration and sinks
  functions/  Column-level helpers (code maps, date parsing, ids, text)
  operators/  generic DataFrame operators (cleaning, keys, quality, extraction)
  plans/      the domain jobs: sales, names, bike, taxi, stations, messages
  streaming/  Structured Streaming sources, stateful operators and sinks
"""

__version__ = "0.1.0"
