"""Storage that tolerates retries and restarts, on any Hadoop-compatible file system."""
