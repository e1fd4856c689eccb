"""Data tests, integrity checks, and monitoring of loads and transform runs."""
