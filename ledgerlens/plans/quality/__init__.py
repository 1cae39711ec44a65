"""Record validation and cross-table integrity checks."""
