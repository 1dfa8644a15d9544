"""Text deduplication: exact duplicates, near duplicates and containment."""
