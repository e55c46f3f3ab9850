"""Readers for Parquet tables, CSV files and exports stored as raw text lines.

Locations can be any Hadoop-compatible path or URI. Set credentials in the cluster configuration.
"""
