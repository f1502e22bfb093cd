"""Structured Streaming jobs for delta lines and link rows that arrive over time.

Every job reads its source as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch into its own folder of an
output table (``<table>/batch_id=<n>``).  A batch that is replayed after a
restart overwrites its own folder, so no row is applied twice, and a reader
takes the newest row per key.
"""
