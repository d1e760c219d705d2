"""Composite jobs: the warehouse load, incremental loads, reports and layout."""
