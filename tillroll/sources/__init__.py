"""Readers for stored tables and for delivered CSV files and workbooks."""
