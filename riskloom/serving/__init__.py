"""Scoring request processing: validation, response caching for retries, scoring and explanations."""
