"""File readers and writers for landed documents, input tables and stored tables."""
