"""Reusable relational operators built from Spark DataFrame operations."""
