"""Organ-failure scores per index visit with labs.

Scores read the rounded lab averages. Mean arterial pressure and the PaO2/FiO2
ratio are output rounded to one digit but banded unrounded. The neurological part
has no data source and is always null; the total counts missing parts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bands as B
from ..functions.rounding import round_half_up

KEYS = ["person_id", "visit_occurrence_id"]
SCORE_COLUMNS = ["map_avg", "pao2_fio2_ratio", "sofa_respiratory_score",
                 "sofa_coagulation_score", "sofa_liver_score", "sofa_neurological_score",
                 "sofa_cardiovascular_score", "sofa_total_score", "sofa_components_available",
                 "sofa_severity_category"]
PARTS = ["sofa_respiratory_score", "sofa_coagulation_score", "sofa_liver_score",
         "sofa_cardiovascular_score"]


def cardiovascular(mean_pressure, vasopressor):
    """Pressure band crossed with vasopressor use; a known pressure with unknown
    vasopressor status scores 2, vasopressors without pressure score 2."""
    high = mean_pressure >= B.MAP_THRESHOLD
    low = mean_pressure < B.MAP_THRESHOLD
    known = (F.when(high & (vasopressor == 0), 0).when(high & (vasopressor == 1), 2)
             .when(low & (vasopressor == 0), 1).when(low & (vasopressor == 1), 3)
             .otherwise(2))
    return (F.when(mean_pressure.isNotNull(), known)
            .when(vasopressor == 1, 2)
            .otherwise(F.lit(None))).cast("int")


def organ_scores(labs: DataFrame, drug_flags: DataFrame, carry=()) -> DataFrame:
    """One row per lab-averages row; vasopressor flag null when no listed drug.

    ``carry`` names lab columns to keep beside the scores.
    """
    vaso = drug_flags.select(*KEYS, "received_any_vasopressor")
    return with_scores(labs.join(vaso, KEYS, "left"), [*KEYS, *carry])


def with_scores(facts: DataFrame, carry) -> DataFrame:
    """The columns ``carry`` of ``facts`` and the scores of each row's lab averages and
    ``received_any_vasopressor``."""
    s, d = F.col("systolic_bp_avg"), F.col("diastolic_bp_avg")
    p, f = F.col("pao2_avg"), F.col("fio2_avg")
    mean_pressure = (2 * d + s) / 3
    ratio = F.when(p.isNotNull() & f.isNotNull() & (f > 0), p / (f / 100))
    parts = {
        "sofa_respiratory_score": B.band(ratio, B.RESPIRATORY_RULES, B.RESPIRATORY_ELSE, cast="int"),
        "sofa_coagulation_score": B.band(F.col("platelets_avg"), B.COAGULATION_RULES,
                                         B.COAGULATION_ELSE, cast="int"),
        "sofa_liver_score": B.band(F.col("bilirubin_avg"), B.LIVER_RULES, B.LIVER_ELSE, cast="int"),
        "sofa_cardiovascular_score": cardiovascular(mean_pressure, F.col("received_any_vasopressor")),
    }
    scored = facts.select(*carry, round_half_up(mean_pressure, 1).alias("map_avg"),
                      round_half_up(ratio, 1).alias("pao2_fio2_ratio"),
                      *[c.alias(n) for n, c in parts.items()])
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in PARTS), F.lit(0)).cast("int")
    available = sum((F.col(n).isNotNull().cast("int") for n in PARTS), F.lit(0)).cast("int")
    return scored.select(
        *carry, "map_avg", "pao2_fio2_ratio", "sofa_respiratory_score",
        "sofa_coagulation_score", "sofa_liver_score",
        F.lit(None).cast("int").alias("sofa_neurological_score"),
        "sofa_cardiovascular_score", total.alias("sofa_total_score"),
        available.alias("sofa_components_available"),
        B.severity(total).alias("sofa_severity_category"))
