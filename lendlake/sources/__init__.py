"""Readers and writers: Parquet tables, catalog CSV, JDBC, file feeds and output folders."""
