"""Readers and writers: Parquet tables, SequenceFiles, text with byte offsets, stage text."""
