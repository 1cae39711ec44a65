"""Monitoring of collection health and run history."""
