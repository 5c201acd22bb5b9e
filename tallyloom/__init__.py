"""tallyloom: a PySpark library that turns raw sales snapshots into trusted analytical tables.

Layers:
  * bronze  -- append-only history of full source snapshots, one load stamp per table and load;
  * silver  -- the latest snapshot per entity, normalised, typed and flagged by quality rules;
  * gold    -- a star schema (five dimensions, two facts) and the reports built on it.

Sub-packages:
  functions  -- Column expressions (text, numbers, dates, hashing, ordering keys)
  sources    -- reading and writing layer tables, bronze loads, replay
  operators  -- DataFrame -> DataFrame building blocks (snapshots, quality, dimensional, ranking)
  plans      -- the sales pipeline and its queries, each a function of (spark, source_dir)
  streaming  -- Structured Streaming jobs over the order feed
"""

__version__ = "0.1.0"
