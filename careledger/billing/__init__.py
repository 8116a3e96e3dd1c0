"""Billing analytics for prescriptions, invoices, corrections and payments.

Functions expect DataFrames with the source column names, read from either the source or the raw layer.
"""
