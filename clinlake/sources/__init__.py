"""Data sources and sinks: declared inputs, directory trees, stored tables and scratch space."""
