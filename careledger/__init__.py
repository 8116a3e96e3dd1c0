"""A Spark warehouse for therapy practices: ingestion, pseudonymisation, data marts and reports."""

__version__ = "0.1.0"
