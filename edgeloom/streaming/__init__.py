"""Structured Streaming jobs that incrementally update stored graph tables.

Each job's ``write_*`` function takes streaming DataFrames and a store path, and returns a
``DataStreamWriter``: set a trigger and start it. To resume without data loss or duplicates, call
the function again with the same store. All state is persisted in the store; no job keeps per-key
state on the executors.
"""
