"""File ingestion: from an export run to a landing folder, then to the bucket and the raw table."""
