"""Cohort plans: selection, long-to-wide facts, scores, outcome and the wide table."""
