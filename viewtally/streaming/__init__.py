"""Streaming jobs that incrementally update stored tables as views arrive.

Each call processes all data delivered since the last call with the same ``out_dir`` and returns
the stored result. Views may arrive weeks late, and late data is never dropped.

Each micro-batch is joined only with the stored state for its own keys, such as its viewers, and
only changed rows are written. State that is bounded per key lives in Spark's state store. Other
state lives in tables, with reads pruned to the affected dates where the table is date-partitioned.
"""
