"""Column helpers for JSON, FHIR data types, date/time arithmetic and keys. All use built-in Spark expressions."""
