"""Reusable relational operators composed from Spark built-ins."""
