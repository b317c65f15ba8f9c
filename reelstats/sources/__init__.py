"""Readers and writers: typed Parquet tables, raw ``::`` text, tab-separated folders."""
