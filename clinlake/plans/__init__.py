"""Table dependencies, storage locations and build jobs."""
