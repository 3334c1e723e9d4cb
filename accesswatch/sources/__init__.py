"""Log sources (stored tables, topics and log files) and parsers that convert them to typed events."""
