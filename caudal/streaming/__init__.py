"""Structured Streaming versions of the incremental jobs.

Every job reads a streaming DataFrame, keeps its progress (and any aggregation state) in
a checkpoint folder, and writes through ``foreachBatch``. Each micro-batch writes to a
folder named by its batch id, or merges by key, so a batch replayed after a restart
replaces its own output instead of adding to it: outputs are exactly once per input row.
``run_until_idle`` drives a query with ``availableNow`` so a scheduled run processes
everything that has landed and stops.
"""
