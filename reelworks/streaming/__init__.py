"""Structured Streaming jobs that commit after every batch and resume from a checkpoint."""
