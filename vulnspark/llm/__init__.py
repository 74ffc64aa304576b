"""Training-text operators: counting, deduplicating, filtering, mixing and packing documents."""
