"""Warehouse reports. Each positional parameter is named after its input table."""
