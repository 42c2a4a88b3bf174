"""Readers and writers for external data: Parquet exports, upload folders, CSV and JSON."""
