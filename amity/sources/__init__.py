"""Readers: declared-schema Parquet tables, raw text lines and the landing feeds."""
