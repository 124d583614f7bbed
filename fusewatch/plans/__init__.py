"""Composed plans: threat scoring and incidents, log analytics, files and feeds."""
