"""Readers for the three feeds: saved payloads, flat tables and Parquet files with schema drift."""
