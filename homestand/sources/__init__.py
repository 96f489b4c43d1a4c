"""Readers that parse raw tables, files, HTML pages and API responses into typed DataFrames."""
