"""Warehouse table definitions, written as DataFrame transformations."""
