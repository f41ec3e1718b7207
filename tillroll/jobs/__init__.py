"""Batch jobs that take input DataFrames and write tables and reports to an output directory."""
