"""Code sets held as data: ``code_sets(set_name, domain_id, concept_id, concept_name)``.

The sets that cohort jobs name are kept by hand, so they are read once to the driver and
turned into ``IN`` lists; other sets of the table, whatever their size, are never read there. An ``IN`` list on
an integer column is pushed into the Parquet scan as an ``In`` filter, so event
tables are pruned at the row-group level before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the sets that cohort jobs read.
COHORT_SETS = r"^(lab_.*|drug_.*|qualifying_condition|ecmo_procedure|crrt)$"
# More codes than this in those sets are an error in the table, not a list kept by hand.
MAX_CODE_ROWS = 200_000
# Largest IN list written into a filter; bigger sets use a broadcast semi join.
MAX_IN_LIST = 5_000


@dataclass(frozen=True)
class CodeSets:
    """Mapping of set name to its sorted concept ids."""

    sets: dict[str, tuple[int, ...]]

    @classmethod
    def from_table(cls, code_sets: DataFrame) -> "CodeSets":
        rows = (code_sets.select("set_name", "concept_id").where(F.col("concept_id").isNotNull() & F.col("set_name").rlike(COHORT_SETS))
                .distinct().limit(MAX_CODE_ROWS + 1).collect())
        if len(rows) > MAX_CODE_ROWS:
            raise ValueError("the cohort's code sets hold more codes than lists kept by hand can")
        sets: dict[str, set[int]] = {}
        for r in rows:
            sets.setdefault(r["set_name"], set()).add(int(r["concept_id"]))
        return cls({k: tuple(sorted(v)) for k, v in sets.items()})

    def codes(self, *names: str) -> list[int]:
        """Union of the named sets (unknown names contribute nothing)."""
        out: set[int] = set()
        for n in names:
            out.update(self.sets.get(n, ()))
        return sorted(out)

    def names_with_prefix(self, prefix: str) -> list[str]:
        return sorted(n for n in self.sets if n.startswith(prefix))

    def codes_with_prefix(self, prefix: str) -> list[int]:
        return self.codes(*self.names_with_prefix(prefix))


def in_codes(col: Column, codes: list[int]) -> Column:
    """Membership test; an empty set matches nothing."""
    if not codes:
        return F.lit(False)
    return col.isin(codes)


def filter_code_set(df: DataFrame, col: str, codes: list[int]) -> DataFrame:
    """Rows of ``df`` whose ``col`` is in ``codes``.

    Short lists become a pushed-down ``IN`` filter; long lists a broadcast semi join
    against the (bounded) code list.
    """
    if len(codes) <= MAX_IN_LIST:
        return df.where(in_codes(F.col(col), codes))
    spark = df.sparkSession
    code_df = spark.createDataFrame([(c,) for c in codes], f"{col} bigint")
    return df.join(F.broadcast(code_df), col, "left_semi")
