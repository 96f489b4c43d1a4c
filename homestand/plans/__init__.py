"""Batch jobs. Each takes DataFrames and directory paths, composes operators and writes its results."""
