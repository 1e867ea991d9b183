"""Readers and writers: Parquet tables, text folders and Hadoop key/value files."""
