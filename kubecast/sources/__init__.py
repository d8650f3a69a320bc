"""Readers and writers: Parquet tables, raw dump text, the block catalog and stored data sets."""
