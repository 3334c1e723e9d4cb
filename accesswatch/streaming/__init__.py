"""Structured Streaming jobs over a topic of raw messages. Each keeps its checkpoints and outputs in one folder."""
