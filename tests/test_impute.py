"""Forest imputation goes column by column, fewest missing cells first."""

import pyarrow as pa

from icucohort import jobs


def test_study_matrix(spark, sf0001):
    wide = jobs.cohort_frame(spark, sf0001)
    cells = {}
    for r in jobs.comparison_study_matrix(spark, sf0001).collect():
        assert cells.setdefault((*r[:3], r["column_name"]), r) is r  # no cell twice
    rows = [r for r in wide.collect() if r["bmi_avg"] is not None]
    names = {k[3] for k in cells}
    assert len(cells) == len(rows) * len(names) and not names & {"wbc_avg", "gender", "died", "age_category"}
    ages = sorted({r["age_category"] for r in rows})
    genders = sorted({r["gender_concept_id"] for r in rows})
    assert {n for n in names if n.startswith("age_category_")} == {f"age_category_{a}" for a in ages[1:]}
    assert {n for n in names if n.startswith("gender_concept_id_")} == {f"gender_concept_id_{g}" for g in genders}
    for r in rows:
        of = lambda name: cells[(*(r[k] for k in jobs.ROW_KEY), name)]
        assert of("obese")["value"] == (r["bmi_avg"] >= 30)
        assert [of(f"age_category_{a}")["value"] for a in ages[1:]] == [r["age_category"] == a for a in ages[1:]]
        for name in ("pao2_avg", "received_heparin"):
            assert of(name)["filled"] == (r[name] is None) and (r[name] is None or of(name)["value"] == r[name])
