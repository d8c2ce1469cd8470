"""Structured Streaming jobs that keep stored tables and the report current.

Every job is a checkpointed ``foreachBatch`` stream whose batch work is
idempotent: a batch replayed after a crash finds its rows already stored
and changes nothing, so restarts neither lose nor double-count data.
"""
