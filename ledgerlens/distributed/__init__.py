"""Distributed primitives that preserve parallelism under key skew."""
