"""Readers for Parquet tables, folders of CSV files, mart exports and the download service."""
