"""Data tests that gate the build, plus data quality and privacy audits of the source."""
