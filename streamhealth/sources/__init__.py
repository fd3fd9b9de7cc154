"""Readers for CSV exports and for the Parquet tables that store them after they are split."""
