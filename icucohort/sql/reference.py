"""Reference SQL (DuckDB dialect) for the cohort jobs, written independently of the
Spark plans. Tests run each text over the same Parquet tables, registered as views
under their table names, and compare the results with the Spark job."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
COHORT_BASE_SQL = (_HERE / "cohort_base.sql").read_text()


def _cohort(final_select: str) -> str:
    return COHORT_BASE_SQL + "\n" + final_select


COHORT_PERSONS_SQL = _cohort("SELECT person_id FROM cohort_persons")
INDEX_VISITS_SQL = _cohort("SELECT * FROM index_visits")
VISIT_DEMOGRAPHICS_SQL = _cohort("SELECT * FROM visit_demographics")
DEMOGRAPHIC_LABELS_SQL = _cohort("SELECT * FROM demographic_labels")
LAB_AVERAGES_SQL = _cohort("SELECT * FROM lab_averages")
VISIT_DRUG_FLAGS_SQL = _cohort("SELECT * FROM visit_drug_flags")
VISIT_CRRT_SQL = _cohort("SELECT * FROM visit_crrt")
ORGAN_SCORES_SQL = _cohort("""
SELECT person_id, visit_occurrence_id, map_avg, pao2_fio2_ratio, sofa_respiratory_score,
       sofa_coagulation_score, sofa_liver_score, sofa_neurological_score,
       sofa_cardiovascular_score, sofa_total_score, sofa_components_available, sofa_severity_category
FROM organ_scores_banded""")
MORTALITY_SQL = _cohort("SELECT * FROM mortality")
COHORT_WIDE_SQL = _cohort("SELECT * FROM cohort_wide")
QUALIFYING_MEASUREMENTS_SQL = _cohort("SELECT * FROM qualifying_measurements")
SITE_PATIENT_COUNTS_SQL = _cohort("""
SELECT patient_site, COUNT(DISTINCT person_id) AS patients,
       COUNT(DISTINCT (person_id, visit_occurrence_id)) AS visits
FROM visit_demographics GROUP BY patient_site""")
SEVERITY_VALUE_COUNTS_SQL = _cohort("""
SELECT COALESCE(o.sofa_severity_category, 'Cannot Calculate') AS value, COUNT(*) AS count
FROM visit_demographics v
LEFT JOIN organ_scores_banded o ON o.person_id = v.person_id AND o.visit_occurrence_id = v.visit_occurrence_id
GROUP BY 1""")
COHORT_WIDE_EARLIEST_DEATH_SQL = _cohort("""
SELECT w.*,
  CAST(CASE WHEN e.death_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS died,
  e.death_date,
  CAST(CASE WHEN e.death_date IS NULL THEN NULL
    WHEN e.death_date BETWEEN w.visit_ecmo_start_date AND w.visit_ecmo_end_date + INTERVAL 30 DAY THEN 1
    ELSE 0 END AS INTEGER) AS died_within_30_days_of_ecmo
FROM (SELECT DISTINCT * EXCLUDE (died, death_date, died_within_30_days_of_ecmo) FROM cohort_wide) w
LEFT JOIN (SELECT person_id, MIN(death_date) AS death_date FROM cohort_deaths GROUP BY person_id) e
  ON e.person_id = w.person_id""")

RECOVERED_SUPPORT_VISITS_SQL = _cohort("""
SELECT p.procedure_occurrence_id, p.person_id, p.procedure_date, COUNT(DISTINCT v.visit_occurrence_id) AS matching_stays,
  CASE WHEN COUNT(DISTINCT v.visit_occurrence_id) = 1 THEN MIN(v.visit_occurrence_id) END AS recovered_visit_id,
  p.person_id NOT IN (SELECT person_id FROM index_visits) AS patient_was_lost
FROM procedure_occurrence p
LEFT JOIN visit_occurrence v ON v.person_id = p.person_id
  AND p.procedure_date BETWEEN v.visit_start_date AND COALESCE(v.visit_end_date, DATE '9999-12-31')
WHERE p.visit_occurrence_id IS NULL AND p.person_id IN (SELECT person_id FROM cohort_persons)
  AND p.procedure_concept_id IN (SELECT concept_id FROM cs WHERE set_name = 'ecmo_procedure')
GROUP BY p.procedure_occurrence_id, p.person_id, p.procedure_date""")
SURVIVAL_CURVE_SQL = _cohort("""
, first_stay AS (
  SELECT DISTINCT ON (person_id) person_id, visit_ecmo_start_date AS first_day, sofa_severity_category
  FROM cohort_wide ORDER BY person_id, visit_ecmo_start_date, visit_occurrence_id
), seen AS (
  SELECT person_id, visit_start_date AS day FROM visit_occurrence
  UNION ALL SELECT person_id, visit_end_date FROM visit_occurrence
  UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence
  UNION ALL SELECT person_id, procedure_date FROM procedure_occurrence
  UNION ALL SELECT person_id, measurement_date FROM measurement
  UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure
), exits AS (
  SELECT f.sofa_severity_category, d.died_on IS NOT NULL AS died,
    date_diff('day', f.first_day, COALESCE(d.died_on, (SELECT MAX(day) FROM seen s WHERE s.person_id = f.person_id))) AS day
  FROM first_stay f
  LEFT JOIN (SELECT person_id, MIN(death_date) AS died_on FROM cohort_deaths GROUP BY person_id) d ON d.person_id = f.person_id
  WHERE d.died_on IS NULL OR d.died_on >= f.first_day
), exit_days AS (
  SELECT severity, day, COUNT(*) FILTER (WHERE died) AS deaths, COUNT(*) FILTER (WHERE NOT died) AS censored
  FROM (SELECT 'all' AS severity, day, died FROM exits UNION ALL SELECT sofa_severity_category, day, died FROM exits)
  GROUP BY severity, day
), risk AS (
  SELECT a.severity, a.day, a.deaths, a.censored, CAST(SUM(b.deaths + b.censored) AS BIGINT) AS at_risk
  FROM exit_days a JOIN exit_days b ON b.severity = a.severity AND b.day >= a.day
  GROUP BY a.severity, a.day, a.deaths, a.censored
)
SELECT a.severity, CAST(a.day AS INTEGER) AS day, a.at_risk, a.deaths, a.censored, PRODUCT(1 - b.deaths / b.at_risk) AS survival
FROM risk a JOIN risk b ON b.severity = a.severity AND b.day <= a.day
GROUP BY a.severity, a.day, a.at_risk, a.deaths, a.censored""")
DAILY_ORGAN_SCORES_SQL = _cohort("""
, day_means AS (
  SELECT q.person_id, q.visit_occurrence_id, q.measurement_date, s.set_name,
    SUM(CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12))) / COUNT(*) AS mean
  FROM qualifying_measurements q JOIN cs s ON s.concept_id = q.measurement_concept_id AND starts_with(s.set_name, 'lab_')
  GROUP BY ALL
), day_values AS (
  SELECT person_id, visit_occurrence_id, measurement_date, set_name AS lab, CASE set_name
    WHEN 'lab_platelets' THEN CAST(round(CAST(CAST(mean AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE)
    WHEN 'lab_bilirubin' THEN CAST(round(CAST(CAST(mean AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)
    ELSE CAST(round(CAST(CAST(mean AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS value
  FROM (SELECT * FROM day_means WHERE set_name <> 'lab_fio2_fallback'
        UNION ALL SELECT * REPLACE ('lab_fio2' AS set_name) FROM day_means f WHERE set_name = 'lab_fio2_fallback' AND NOT EXISTS (
          SELECT 1 FROM day_means m WHERE m.set_name = 'lab_fio2' AND m.person_id = f.person_id
            AND m.visit_occurrence_id = f.visit_occurrence_id AND m.measurement_date = f.measurement_date))
), days AS (
  SELECT person_id, visit_occurrence_id, visit_ecmo_start_date, CAST(UNNEST(generate_series(visit_ecmo_start_date, visit_ecmo_end_date,
    INTERVAL 1 DAY)) AS DATE) AS day
  FROM index_visits
), latest AS (
  SELECT d.person_id, d.visit_occurrence_id, d.day, CAST(date_diff('day', d.visit_ecmo_start_date, d.day) AS INTEGER) AS support_day,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_systolic_bp') AS sbp,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_diastolic_bp') AS dbp,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_pao2') AS pao2,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_fio2') AS fio2,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_platelets') AS platelets,
    ARG_MAX(v.value, v.measurement_date) FILTER (WHERE v.lab = 'lab_bilirubin') AS bilirubin
  FROM days d LEFT JOIN day_values v ON v.person_id = d.person_id AND v.visit_occurrence_id = d.visit_occurrence_id
    AND v.measurement_date <= d.day
  GROUP BY ALL
), inputs AS (
  SELECT l.*, (2 * dbp + sbp) / 3 AS pressure, CASE WHEN fio2 > 0 THEN pao2 / (fio2 / 100) END AS ratio, EXISTS (
    SELECT 1 FROM drug_exposure e WHERE e.person_id = l.person_id AND e.visit_occurrence_id = l.visit_occurrence_id
      AND e.drug_concept_id IN (SELECT concept_id FROM cs WHERE set_name = 'drug_any_vasopressor')
      AND l.day BETWEEN e.drug_exposure_start_date AND COALESCE(e.drug_exposure_end_date, e.drug_exposure_start_date)) AS pressor
  FROM latest l
), parts AS (
  SELECT person_id, visit_occurrence_id, day, support_day,
    CAST(round(CAST(CAST(pressure AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS map_avg,
    CAST(round(CAST(CAST(ratio AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pao2_fio2_ratio,
    CASE WHEN ratio >= 400 THEN 0 WHEN ratio >= 300 THEN 1 WHEN ratio >= 200 THEN 2 WHEN ratio >= 100 THEN 3
      WHEN ratio IS NOT NULL THEN 4 END AS sofa_respiratory_score,
    CASE WHEN platelets >= 150 THEN 0 WHEN platelets >= 100 THEN 1 WHEN platelets >= 50 THEN 2 WHEN platelets >= 20 THEN 3
      WHEN platelets IS NOT NULL THEN 4 END AS sofa_coagulation_score,
    CASE WHEN bilirubin < 1.2 THEN 0 WHEN bilirubin < 2 THEN 1 WHEN bilirubin < 6 THEN 2 WHEN bilirubin < 12 THEN 3
      WHEN bilirubin IS NOT NULL THEN 4 END AS sofa_liver_score,
    CASE WHEN pressure IS NULL AND pressor THEN 2 WHEN pressure >= 70 THEN 2 * pressor::INTEGER
      WHEN pressure < 70 THEN 1 + 2 * pressor::INTEGER END AS sofa_cardiovascular_score
  FROM inputs
)
SELECT *, list_sum([sofa_respiratory_score, sofa_coagulation_score, sofa_liver_score, sofa_cardiovascular_score]) AS sofa_total_score,
  list_count([sofa_respiratory_score, sofa_coagulation_score, sofa_liver_score, sofa_cardiovascular_score]) AS sofa_components_available
FROM parts""")

# Listed lab and vital rows, each distinct row once, null values kept.
FILTER_CODE_SET_SQL = """
SELECT DISTINCT measurement_id, person_id, visit_occurrence_id, measurement_concept_id,
       measurement_date, value_as_number
FROM measurement
WHERE measurement_concept_id IN (SELECT concept_id FROM code_sets WHERE starts_with(set_name, 'lab_'))"""

# Whole-row de-duplicated measurement table.
MEASUREMENT_DEDUP_SQL = "SELECT DISTINCT * FROM measurement"

# Row counts, distinct rows, distinct persons and null visit keys per input table.
OMOP_TABLE_COUNTS_SQL = """
SELECT 'person' AS table_name, COUNT(*) AS row_count,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM person)) AS distinct_rows,
  COUNT(DISTINCT person_id) AS distinct_persons, CAST(NULL AS BIGINT) AS null_visit_rows FROM person
UNION ALL
SELECT 'visit_occurrence', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM visit_occurrence)),
  COUNT(DISTINCT person_id), COUNT(*) FILTER (WHERE visit_occurrence_id IS NULL) FROM visit_occurrence
UNION ALL
SELECT 'condition_occurrence', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM condition_occurrence)),
  COUNT(DISTINCT person_id), COUNT(*) FILTER (WHERE visit_occurrence_id IS NULL) FROM condition_occurrence
UNION ALL
SELECT 'procedure_occurrence', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM procedure_occurrence)),
  COUNT(DISTINCT person_id), COUNT(*) FILTER (WHERE visit_occurrence_id IS NULL) FROM procedure_occurrence
UNION ALL
SELECT 'measurement', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM measurement)),
  COUNT(DISTINCT person_id), COUNT(*) FILTER (WHERE visit_occurrence_id IS NULL) FROM measurement
UNION ALL
SELECT 'drug_exposure', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drug_exposure)),
  COUNT(DISTINCT person_id), COUNT(*) FILTER (WHERE visit_occurrence_id IS NULL) FROM drug_exposure
UNION ALL
SELECT 'death', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM death)),
  COUNT(DISTINCT person_id), CAST(NULL AS BIGINT) FROM death
UNION ALL
SELECT 'code_sets', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM code_sets)),
  CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM code_sets"""

# Approximate-percentile inputs: each distinct lab row with a positive value, by set.
LAB_VALUE_COUNTS_SQL = """
SELECT s.set_name, COUNT(*) AS n
FROM (SELECT DISTINCT measurement_id, measurement_concept_id, value_as_number FROM measurement
      WHERE value_as_number IS NOT NULL AND value_as_number > 0) m
JOIN (SELECT DISTINCT set_name, concept_id FROM code_sets WHERE starts_with(set_name, 'lab_')) s
  ON s.concept_id = m.measurement_concept_id
GROUP BY s.set_name"""
