"""Incremental upkeep of the review summary and the fact table."""
