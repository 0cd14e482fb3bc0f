"""Sinks: result tables, Kafka, a key-value hash store, a search index and JDBC.

Each external sink is split in two: a pure function that builds the exact
rows to send (testable, and what the jobs return), and a writer that sends
a DataFrame of those rows, one connection per partition, in bulk.  Hosts
and credentials always come from the caller.
"""
