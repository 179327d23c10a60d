"""DataFrame building blocks: parsing, per-file summaries, and skew-tolerant grouping."""
