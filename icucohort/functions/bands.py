"""Rule-driven banding and code labelling as column expressions.

Scoring and labelling rules are data (lists of rule rows); one generic operator turns
them into a ``CASE WHEN`` chain that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<=": lambda c, t: c <= t,
    "<": lambda c, t: c < t,
    "==": lambda c, t: c == t,
}


def band(col: Column, rules: Sequence[tuple[str, float, object]], otherwise,
         on_null=None, cast: str | None = None) -> Column:
    """First matching ``(op, threshold, value)`` rule wins; else ``otherwise``.

    ``on_null``: value when ``col`` is null (default null). Pass ``otherwise`` to
    let nulls fall through to the else branch, as SQL ``CASE`` does.
    """
    expr = None
    for op, threshold, value in rules:
        cond = _OPS[op](col, F.lit(threshold))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    expr = other if expr is None else expr.otherwise(other)
    null_value = on_null if isinstance(on_null, Column) else F.lit(on_null)
    out = F.when(col.isNull(), null_value).otherwise(expr)
    return out.cast(cast) if cast else out


def label_codes(col: Column, mapping: Mapping[object, str], otherwise) -> Column:
    """Exact-match code to label map; unmatched (and null) codes get ``otherwise``."""
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return other if expr is None else expr.otherwise(other)


# Organ-failure score rules (sequential-organ-failure style, four organs scored).
# PaO2/FiO2 ratio bands: >=400 -> 0, >=300 -> 1, >=200 -> 2, >=100 -> 3, else 4.
RESPIRATORY_RULES = [(">=", 400, 0), (">=", 300, 1), (">=", 200, 2), (">=", 100, 3)]
RESPIRATORY_ELSE = 4
# Platelet count bands: >=150 -> 0, >=100 -> 1, >=50 -> 2, >=20 -> 3, else 4.
COAGULATION_RULES = [(">=", 150, 0), (">=", 100, 1), (">=", 50, 2), (">=", 20, 3)]
COAGULATION_ELSE = 4
# Bilirubin bands: <1.2 -> 0, <2 -> 1, <6 -> 2, <12 -> 3, else 4.
LIVER_RULES = [("<", 1.2, 0), ("<", 2.0, 1), ("<", 6.0, 2), ("<", 12.0, 3)]
LIVER_ELSE = 4
# Mean arterial pressure threshold of the cardiovascular score.
MAP_THRESHOLD = 70

# Total-score severity bands, and the label when no score exists.
SEVERITY_RULES = [("<=", 6, "Low (0-6)"), ("<=", 9, "Moderate (7-9)"),
                  ("<=", 12, "High (10-12)")]
SEVERITY_ELSE = "Very High (13-16)"
SEVERITY_MISSING = "Cannot Calculate"

# Age at admission bands (a null age falls to the last band).
AGE_RULES = [("<", 30, "Under 30"), ("<", 50, "30-49"), ("<", 70, "50-69")]
AGE_ELSE = "70 and over"

# Support-duration bands in days (a null duration falls to the last band).
DURATION_RULES = [("==", 0, "Same day (0 days)"), ("<=", 7, "Short (1-7 days)"),
                  ("<=", 30, "Medium (8-30 days)")]
DURATION_ELSE = "Long (>30 days)"

# Site code labels; any other site value is kept as stored.
SITE_LABELS = {"SITE-1": "Site 1 (9 patients)", "SITE-2": "Site 2 (31 patients)",
               "SITE-7": "Site 7 (131 patients)"}
# Gender concept labels; other codes are 'Unknown'.
GENDER_LABELS = {8507: "Male", 8532: "Female"}
GENDER_ELSE = "Unknown"
# Race concept labels; other codes are 'Other/Unknown'.
RACE_LABELS = {8527: "White", 8516: "Black or African American",
               38003599: "African American", 8515: "Asian",
               8657: "American Indian or Alaska Native", 0: "Not Specified"}
RACE_ELSE = "Other/Unknown"
# Ethnicity concept labels; other codes are 'Other/Unknown'.
ETHNICITY_LABELS = {38003564: "Not Hispanic or Latino", 38003563: "Hispanic or Latino",
                    0: "Not Specified"}
ETHNICITY_ELSE = "Other/Unknown"


def severity(total: Column) -> Column:
    return band(total, SEVERITY_RULES, SEVERITY_ELSE, on_null=SEVERITY_MISSING)


def age_category(age: Column) -> Column:
    return band(age, AGE_RULES, AGE_ELSE, on_null=AGE_ELSE)


def duration_category(days: Column) -> Column:
    return band(days, DURATION_RULES, DURATION_ELSE, on_null=DURATION_ELSE)
