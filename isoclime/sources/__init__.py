"""Readers and writers: raw CSV, tab-separated key-value text, Parquet tables and restartable output folders."""
