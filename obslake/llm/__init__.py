"""Preparation of language-model training data: scans, filters, near-duplicate detection, archives and packing.

Each operator takes DataFrames and returns one; `obslake.llm.jobs` runs them over a folder of tables.
"""
