"""Text-corpus operators for training data: deduplication, scoring, mixing, packing and search."""
