"""Readers and writers: Parquet tables, plain text lines, and the text formats of models and counts."""
