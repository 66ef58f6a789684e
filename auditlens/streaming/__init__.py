"""Structured Streaming jobs: continuous alert evaluation and unified scoring."""
