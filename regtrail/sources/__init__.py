"""Readers and sinks: input tables, dump files, ZIP shards, uploads and the CSV export."""
