"""Column-level building blocks: item-list parsing, seeded hashes, scores."""
