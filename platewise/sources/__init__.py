"""Readers and writers for tables, CSV and text files, partner deliveries and intermediate results."""
