"""Storage layer for job output tables.

Spark reads and writes all data as plain Parquet. These modules only track which folders make up a
table, which allows safe overwrites and merges without the extra JARs of a table format.
"""
