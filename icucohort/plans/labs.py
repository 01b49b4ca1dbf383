"""Long-to-wide lab and vital-sign averages per index visit.

Qualifying rows: concept in a ``lab_*`` code set, value present and positive, visit
known. Each measurement id counts once. The output spec is data: one row per output
column with its code set(s) and rounding digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import round_half_up, safe_ratio
from ..operators.codesets import CodeSets, filter_code_set, in_codes

KEYS = ["person_id", "visit_occurrence_id"]
LAB_PREFIX = "lab_"

# Output column, code set, fallback code set (used when the visit has no value of the
# first set), rounding digits. The order is the output column order.
LAB_SPEC = [
    ("bmi_avg", "lab_bmi", None, 1),
    ("wbc_avg", "lab_wbc", None, 1),
    ("lactate_avg", "lab_lactate", None, 2),
    ("creatinine_avg", "lab_creatinine", None, 2),
    ("ferritin_avg", "lab_ferritin", None, 1),
    ("fibrin_avg", "lab_fibrin", None, 2),
    ("crp_avg", "lab_crp", None, 1),
    ("neutrophil_count_avg", "lab_neutrophil_count", None, 1),
    ("lymphocyte_count_avg", "lab_lymphocyte_count", None, 1),
    ("pao2_avg", "lab_pao2", None, 1),
    ("fio2_avg", "lab_fio2", "lab_fio2_fallback", 1),
    ("platelets_avg", "lab_platelets", None, 0),
    ("bilirubin_avg", "lab_bilirubin", None, 2),
    ("systolic_bp_avg", "lab_systolic_bp", None, 1),
    ("diastolic_bp_avg", "lab_diastolic_bp", None, 1),
]
# Ratio of two unrounded averages: output, numerator column, denominator column, digits.
RATIO_SPEC = [("neutrophil_lymphocyte_ratio", "neutrophil_count_avg", "lymphocyte_count_avg", 2)]

# Exact type of values while averaging.
EXACT_TYPE = "decimal(38,12)"

LAB_COLUMNS = ["bmi_avg", "wbc_avg", "lactate_avg", "creatinine_avg", "ferritin_avg",
               "fibrin_avg", "crp_avg", "neutrophil_count_avg", "lymphocyte_count_avg",
               "neutrophil_lymphocyte_ratio", "pao2_avg", "fio2_avg", "platelets_avg",
               "bilirubin_avg", "systolic_bp_avg", "diastolic_bp_avg"]


def qualifying_rows(measurement: DataFrame, codes: CodeSets) -> DataFrame:
    """Listed lab rows with a present, positive value and a known visit."""
    rows = filter_code_set(measurement, "measurement_concept_id", codes.codes_with_prefix(LAB_PREFIX))
    return rows.where(F.col("value_as_number").isNotNull() & (F.col("value_as_number") > 0)
                      & F.col("visit_occurrence_id").isNotNull())


def _set_names(spec=LAB_SPEC) -> list[str]:
    names = []
    for _, primary, fallback, _ in spec:
        names.append(primary)
        if fallback:
            names.append(fallback)
    return names


def raw_averages(rows: DataFrame, codes: CodeSets, spec=LAB_SPEC, keys=KEYS) -> DataFrame:
    """Unrounded per-set averages ``avg__<set>`` per (person, visit), or per ``keys``.

    Means are taken in exact decimal arithmetic, so that rounding half away from
    zero sees the true mean (two charted values 8795.5 and 8795.6 average to
    exactly 8795.55, not to a binary neighbour of it).

    One hash aggregate with a map-side partial step: a visit holding a large share
    of all rows is combined locally before the shuffle, so it cannot swamp a task.
    """
    concept = F.col("measurement_concept_id")
    exact = F.col("value_as_number").cast(EXACT_TYPE)
    aggs = [F.avg(F.when(in_codes(concept, codes.codes(s)), exact))
            .alias(f"avg__{s}") for s in _set_names(spec)]
    return rows.groupBy(*keys).agg(*aggs)


def finish_averages(raw: DataFrame, spec=LAB_SPEC, ratios=RATIO_SPEC, keys=KEYS) -> DataFrame:
    """Apply fallbacks, ratios of unrounded averages, and per-column rounding."""
    unrounded = {}
    for out, primary, fallback, _ in spec:
        c = F.col(f"avg__{primary}")
        unrounded[out] = F.coalesce(c, F.col(f"avg__{fallback}")) if fallback else c
    for out, num, den, _ in ratios:
        unrounded[out] = safe_ratio(unrounded[num].cast("double"), unrounded[den].cast("double"))
    digits = {out: d for out, _, _, d in spec} | {out: d for out, _, _, d in ratios}
    return raw.select(*keys, *[round_half_up(unrounded[c], digits[c]).alias(c) for c in LAB_COLUMNS])


def dedup_measurements(rows: DataFrame) -> DataFrame:
    """Each measurement id once (copies of an id are whole-row repeats)."""
    return rows.dropDuplicates(["measurement_id"])


def lab_averages(measurement: DataFrame, index: DataFrame, codes: CodeSets,
                 broadcast_index: bool) -> DataFrame:
    """Rounded lab averages per index visit with at least one qualifying row.

    Small index: the visit keys are broadcast into the measurement scan (no shuffle
    of the big table by visit), then rows are de-duplicated by id and aggregated.
    Large index: de-duplicate and aggregate first (both skew-safe), then join the
    one-row-per-visit result to the index.
    """
    rows = qualifying_rows(measurement, codes).select(
        "measurement_id", *KEYS, "measurement_concept_id", "value_as_number")
    keys = index.select(*KEYS)
    if broadcast_index:
        rows = rows.join(F.broadcast(keys), KEYS, "left_semi")
        raw = raw_averages(dedup_measurements(rows), codes)
    else:
        raw = raw_averages(dedup_measurements(rows), codes).join(keys, KEYS, "inner")
    return finish_averages(raw)
