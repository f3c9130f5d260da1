"""Reusable relational blocks built from Spark's own operators."""
