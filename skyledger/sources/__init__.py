"""Readers and writers: stored tables, landed feed payloads, municipal CSV
files, run-hour snapshots and relational databases."""
