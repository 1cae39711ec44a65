"""Structured Streaming jobs for continuous collection and incremental view maintenance."""
