"""Column-expression helpers: rounding, rule-driven bands and labels."""
