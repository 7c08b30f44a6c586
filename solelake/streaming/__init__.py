"""Structured Streaming jobs: feed files processed as they arrive, checkpointed."""
