"""Readers and writers: Parquet tables, the payment topic and its decoding."""
