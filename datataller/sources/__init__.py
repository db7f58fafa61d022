"""Readers and writers: declared table schemas, CSV, catalog tables, HTTP
fetching and batch-partitioned version logs."""
