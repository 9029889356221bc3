"""Readers and writers: files, catalog tables, JDBC and raw CSV export lines."""
