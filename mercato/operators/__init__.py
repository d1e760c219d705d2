"""Table-level steps: cleaning, dense keys, quality checks, top-k and joins."""
