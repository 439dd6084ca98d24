"""Readers and writers for the lender's tables, CSV files and prediction files."""
