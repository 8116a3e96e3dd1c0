"""Readers that apply declared schemas to the live practice database or a Parquet copy of it."""
