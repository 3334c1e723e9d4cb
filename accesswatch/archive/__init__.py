"""The raw archive: deduplicated, unmodified messages, with tools to inspect them and rebuild derived data."""
