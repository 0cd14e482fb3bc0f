"""Structured Streaming jobs.

Each job takes a streaming DataFrame of raw rows (from Kafka via
``tidemark.sources.feed.read_kafka``, or a folder of files), writes its
result to a table folder and keeps its progress and state under a
checkpoint folder, so a stopped job resumes without losing or repeating
input.  Stateful operators use the RocksDB state store.
"""
