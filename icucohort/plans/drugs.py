"""0/1 medication-group flags per index visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.codesets import CodeSets, filter_code_set, in_codes

KEYS = ["person_id", "visit_occurrence_id"]
DRUG_PREFIX = "drug_"

# Medication groups in output order; each reads code set ``drug_<group>``.
DRUG_GROUPS = ["norepinephrine", "vasopressin", "epinephrine", "angiotensin_ii",
               "any_vasopressor", "succinylcholine", "rocuronium", "vecuronium",
               "cisatracurium", "hydrocortisone", "methylprednisolone", "dexamethasone",
               "heparin", "fentanyl", "propofol", "enoxaparin"]
DRUG_COLUMNS = [f"received_{g}" for g in DRUG_GROUPS]


def visit_drug_flags(drugs: DataFrame, index: DataFrame, codes: CodeSets,
                     broadcast_index: bool) -> DataFrame:
    """Flags for index visits that received at least one listed drug.

    Visits with no listed drug get no row, so their flags are null after the wide
    table's left join (not 0). ``max`` is idempotent, so repeated rows need no
    de-duplication; the aggregate combines map-side before the shuffle.
    """
    listed = codes.codes_with_prefix(DRUG_PREFIX)
    rows = (filter_code_set(drugs, "drug_concept_id", listed)
            .where(F.col("visit_occurrence_id").isNotNull())
            .select(*KEYS, "drug_concept_id"))
    keys = index.select(*KEYS)
    concept = F.col("drug_concept_id")
    aggs = [F.max(F.when(in_codes(concept, codes.codes(f"{DRUG_PREFIX}{g}")), 1).otherwise(0))
            .cast("int").alias(f"received_{g}") for g in DRUG_GROUPS]
    if broadcast_index:
        return rows.join(F.broadcast(keys), KEYS, "left_semi").groupBy(*KEYS).agg(*aggs)
    return rows.groupBy(*KEYS).agg(*aggs).join(keys, KEYS, "left_semi")
