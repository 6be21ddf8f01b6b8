"""Readers and writers for Parquet folders, CSV exchange files and updatable tables."""
