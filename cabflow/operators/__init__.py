"""Reusable relational blocks: dedup, zone joins, exact percentiles, ranks, checks, sketches."""
