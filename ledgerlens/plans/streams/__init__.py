"""Streaming jobs that replay a store's full history."""
