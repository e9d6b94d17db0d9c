"""Structured Streaming versions of the incremental jobs.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into versioned tables tagged with the micro-batch id, so a
batch that is replayed after a failure finds its write already committed and
skips it: restarts neither lose nor double-count rows.
"""
