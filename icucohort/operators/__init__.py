"""Reusable DataFrame operators: code sets, joins, prefix sums, order statistics."""
