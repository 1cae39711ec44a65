"""Analytics jobs for fees, blocks, activity and lineage."""
