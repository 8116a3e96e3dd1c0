"""Warehouse jobs: extract, build, export, dashboard refresh, and the sync that orchestrates them."""
