"""Streaming jobs: raw exports read with ``readStream`` and kept current in stored tables."""
