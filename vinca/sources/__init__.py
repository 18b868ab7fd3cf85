"""Readers and writers: the Parquet tables, the catalog CSV and the table store."""
