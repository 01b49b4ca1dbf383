-- Shared common table expressions of the cohort reference queries (DuckDB dialect).
-- Each reference query is this WITH list followed by its own final SELECT.
-- Doubles become decimals through their shortest printed form (8795.55 stays 8795.55),
-- then round half away from zero.
WITH
cs AS (SELECT DISTINCT set_name, concept_id FROM code_sets),
support_rows AS (
  SELECT person_id, visit_occurrence_id, procedure_date
  FROM procedure_occurrence
  WHERE procedure_concept_id IN (SELECT concept_id FROM cs WHERE set_name = 'ecmo_procedure')
),
cohort_persons AS (
  SELECT DISTINCT c.person_id
  FROM condition_occurrence c
  WHERE c.condition_concept_id IN (SELECT concept_id FROM cs WHERE set_name = 'qualifying_condition')
    AND c.person_id IN (SELECT person_id FROM support_rows)
),
index_visits AS (
  SELECT person_id, visit_occurrence_id,
         MIN(procedure_date) AS visit_ecmo_start_date,
         MAX(procedure_date) AS visit_ecmo_end_date,
         CAST(date_diff('day', MIN(procedure_date), MAX(procedure_date)) AS INTEGER) AS ecmo_duration_days
  FROM support_rows
  WHERE visit_occurrence_id IS NOT NULL
    AND person_id IN (SELECT person_id FROM cohort_persons)
  GROUP BY person_id, visit_occurrence_id
),
visit_demographics AS (
  SELECT iv.person_id, iv.visit_occurrence_id, p.src_name AS patient_site,
         p.gender_concept_id, p.race_concept_id, p.ethnicity_concept_id, v.visit_start_date,
         CAST(year(v.visit_start_date) - p.year_of_birth AS INTEGER) AS age_at_admission,
         iv.visit_ecmo_start_date, iv.visit_ecmo_end_date, iv.ecmo_duration_days
  FROM index_visits iv
  JOIN person p ON p.person_id = iv.person_id
  JOIN visit_occurrence v ON v.person_id = iv.person_id AND v.visit_occurrence_id = iv.visit_occurrence_id
),
demographic_labels AS (
  SELECT person_id, visit_occurrence_id,
    CASE patient_site WHEN 'SITE-1' THEN 'Site 1 (9 patients)' WHEN 'SITE-2' THEN 'Site 2 (31 patients)'
      WHEN 'SITE-7' THEN 'Site 7 (131 patients)' ELSE patient_site END AS site_description,
    CASE WHEN gender_concept_id = 8507 THEN 'Male' WHEN gender_concept_id = 8532 THEN 'Female'
      ELSE 'Unknown' END AS gender,
    CASE WHEN race_concept_id = 8527 THEN 'White' WHEN race_concept_id = 8516 THEN 'Black or African American'
      WHEN race_concept_id = 38003599 THEN 'African American' WHEN race_concept_id = 8515 THEN 'Asian'
      WHEN race_concept_id = 8657 THEN 'American Indian or Alaska Native'
      WHEN race_concept_id = 0 THEN 'Not Specified' ELSE 'Other/Unknown' END AS race,
    CASE WHEN ethnicity_concept_id = 38003564 THEN 'Not Hispanic or Latino'
      WHEN ethnicity_concept_id = 38003563 THEN 'Hispanic or Latino'
      WHEN ethnicity_concept_id = 0 THEN 'Not Specified' ELSE 'Other/Unknown' END AS ethnicity,
    CASE WHEN age_at_admission < 30 THEN 'Under 30' WHEN age_at_admission < 50 THEN '30-49'
      WHEN age_at_admission < 70 THEN '50-69' ELSE '70 and over' END AS age_category,
    CASE WHEN ecmo_duration_days = 0 THEN 'Same day (0 days)' WHEN ecmo_duration_days <= 7 THEN 'Short (1-7 days)'
      WHEN ecmo_duration_days <= 30 THEN 'Medium (8-30 days)' ELSE 'Long (>30 days)' END AS ecmo_duration_category
  FROM visit_demographics
),
qualifying_measurements AS (
  SELECT DISTINCT m.measurement_id, m.person_id, m.visit_occurrence_id, m.measurement_concept_id,
         m.value_as_number, m.measurement_date
  FROM measurement m
  JOIN index_visits iv ON iv.person_id = m.person_id AND iv.visit_occurrence_id = m.visit_occurrence_id
  WHERE m.measurement_concept_id IN (SELECT concept_id FROM cs WHERE starts_with(set_name, 'lab_'))
    AND m.value_as_number IS NOT NULL AND m.value_as_number > 0
),
lab_raw AS (
  SELECT q.person_id, q.visit_occurrence_id,
    SUM(CASE WHEN s.set_name = 'lab_bmi' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_bmi' THEN 1 END) AS bmi,
    SUM(CASE WHEN s.set_name = 'lab_wbc' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_wbc' THEN 1 END) AS wbc,
    SUM(CASE WHEN s.set_name = 'lab_lactate' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_lactate' THEN 1 END) AS lactate,
    SUM(CASE WHEN s.set_name = 'lab_creatinine' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_creatinine' THEN 1 END) AS creatinine,
    SUM(CASE WHEN s.set_name = 'lab_ferritin' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_ferritin' THEN 1 END) AS ferritin,
    SUM(CASE WHEN s.set_name = 'lab_fibrin' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_fibrin' THEN 1 END) AS fibrin,
    SUM(CASE WHEN s.set_name = 'lab_crp' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_crp' THEN 1 END) AS crp,
    SUM(CASE WHEN s.set_name = 'lab_neutrophil_count' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_neutrophil_count' THEN 1 END) AS neut,
    SUM(CASE WHEN s.set_name = 'lab_lymphocyte_count' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_lymphocyte_count' THEN 1 END) AS lymph,
    SUM(CASE WHEN s.set_name = 'lab_pao2' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_pao2' THEN 1 END) AS pao2,
    SUM(CASE WHEN s.set_name = 'lab_fio2' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_fio2' THEN 1 END) AS fio2,
    SUM(CASE WHEN s.set_name = 'lab_fio2_fallback' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_fio2_fallback' THEN 1 END) AS fio2_fb,
    SUM(CASE WHEN s.set_name = 'lab_platelets' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_platelets' THEN 1 END) AS platelets,
    SUM(CASE WHEN s.set_name = 'lab_bilirubin' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_bilirubin' THEN 1 END) AS bilirubin,
    SUM(CASE WHEN s.set_name = 'lab_systolic_bp' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_systolic_bp' THEN 1 END) AS sbp,
    SUM(CASE WHEN s.set_name = 'lab_diastolic_bp' THEN CAST(CAST(q.value_as_number AS VARCHAR) AS DECIMAL(38,12)) END)
      / COUNT(CASE WHEN s.set_name = 'lab_diastolic_bp' THEN 1 END) AS dbp
  FROM qualifying_measurements q
  JOIN cs s ON s.concept_id = q.measurement_concept_id AND starts_with(s.set_name, 'lab_')
  GROUP BY q.person_id, q.visit_occurrence_id
),
lab_averages AS (
  SELECT person_id, visit_occurrence_id,
    CAST(round(CAST(CAST(bmi AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS bmi_avg,
    CAST(round(CAST(CAST(wbc AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS wbc_avg,
    CAST(round(CAST(CAST(lactate AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS lactate_avg,
    CAST(round(CAST(CAST(creatinine AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS creatinine_avg,
    CAST(round(CAST(CAST(ferritin AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS ferritin_avg,
    CAST(round(CAST(CAST(fibrin AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS fibrin_avg,
    CAST(round(CAST(CAST(crp AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS crp_avg,
    CAST(round(CAST(CAST(neut AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS neutrophil_count_avg,
    CAST(round(CAST(CAST(lymph AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS lymphocyte_count_avg,
    CAST(round(CAST(CAST(neut / NULLIF(lymph, 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS neutrophil_lymphocyte_ratio,
    CAST(round(CAST(CAST(pao2 AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pao2_avg,
    CAST(round(CAST(CAST(COALESCE(fio2, fio2_fb) AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS fio2_avg,
    CAST(round(CAST(CAST(platelets AS VARCHAR) AS DECIMAL(38,12)), 0) AS DOUBLE) AS platelets_avg,
    CAST(round(CAST(CAST(bilirubin AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS bilirubin_avg,
    CAST(round(CAST(CAST(sbp AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS systolic_bp_avg,
    CAST(round(CAST(CAST(dbp AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS diastolic_bp_avg
  FROM lab_raw
),
drug_rows AS (
  SELECT d.person_id, d.visit_occurrence_id, d.drug_concept_id
  FROM drug_exposure d
  JOIN index_visits iv ON iv.person_id = d.person_id AND iv.visit_occurrence_id = d.visit_occurrence_id
  WHERE d.drug_concept_id IN (SELECT concept_id FROM cs WHERE starts_with(set_name, 'drug_'))
),
visit_drug_flags AS (
  SELECT r.person_id, r.visit_occurrence_id,
    CAST(MAX(CASE WHEN s.set_name = 'drug_norepinephrine' THEN 1 ELSE 0 END) AS INTEGER) AS received_norepinephrine,
    CAST(MAX(CASE WHEN s.set_name = 'drug_vasopressin' THEN 1 ELSE 0 END) AS INTEGER) AS received_vasopressin,
    CAST(MAX(CASE WHEN s.set_name = 'drug_epinephrine' THEN 1 ELSE 0 END) AS INTEGER) AS received_epinephrine,
    CAST(MAX(CASE WHEN s.set_name = 'drug_angiotensin_ii' THEN 1 ELSE 0 END) AS INTEGER) AS received_angiotensin_ii,
    CAST(MAX(CASE WHEN s.set_name = 'drug_any_vasopressor' THEN 1 ELSE 0 END) AS INTEGER) AS received_any_vasopressor,
    CAST(MAX(CASE WHEN s.set_name = 'drug_succinylcholine' THEN 1 ELSE 0 END) AS INTEGER) AS received_succinylcholine,
    CAST(MAX(CASE WHEN s.set_name = 'drug_rocuronium' THEN 1 ELSE 0 END) AS INTEGER) AS received_rocuronium,
    CAST(MAX(CASE WHEN s.set_name = 'drug_vecuronium' THEN 1 ELSE 0 END) AS INTEGER) AS received_vecuronium,
    CAST(MAX(CASE WHEN s.set_name = 'drug_cisatracurium' THEN 1 ELSE 0 END) AS INTEGER) AS received_cisatracurium,
    CAST(MAX(CASE WHEN s.set_name = 'drug_hydrocortisone' THEN 1 ELSE 0 END) AS INTEGER) AS received_hydrocortisone,
    CAST(MAX(CASE WHEN s.set_name = 'drug_methylprednisolone' THEN 1 ELSE 0 END) AS INTEGER) AS received_methylprednisolone,
    CAST(MAX(CASE WHEN s.set_name = 'drug_dexamethasone' THEN 1 ELSE 0 END) AS INTEGER) AS received_dexamethasone,
    CAST(MAX(CASE WHEN s.set_name = 'drug_heparin' THEN 1 ELSE 0 END) AS INTEGER) AS received_heparin,
    CAST(MAX(CASE WHEN s.set_name = 'drug_fentanyl' THEN 1 ELSE 0 END) AS INTEGER) AS received_fentanyl,
    CAST(MAX(CASE WHEN s.set_name = 'drug_propofol' THEN 1 ELSE 0 END) AS INTEGER) AS received_propofol,
    CAST(MAX(CASE WHEN s.set_name = 'drug_enoxaparin' THEN 1 ELSE 0 END) AS INTEGER) AS received_enoxaparin
  FROM drug_rows r
  JOIN cs s ON s.concept_id = r.drug_concept_id AND starts_with(s.set_name, 'drug_')
  GROUP BY r.person_id, r.visit_occurrence_id
),
visit_crrt AS (
  SELECT iv.person_id, iv.visit_occurrence_id,
    CAST(CASE WHEN EXISTS (
      SELECT 1 FROM procedure_occurrence p
      WHERE p.person_id = iv.person_id AND p.visit_occurrence_id = iv.visit_occurrence_id
        AND p.procedure_concept_id IN (SELECT concept_id FROM cs WHERE set_name = 'crrt'))
    THEN 1 ELSE 0 END AS INTEGER) AS received_crrt
  FROM index_visits iv
),
score_inputs AS (
  SELECT l.*, f.received_any_vasopressor AS vaso,
    (2 * l.diastolic_bp_avg + l.systolic_bp_avg) / 3 AS map_raw,
    CASE WHEN l.pao2_avg IS NOT NULL AND l.fio2_avg IS NOT NULL AND l.fio2_avg > 0
      THEN l.pao2_avg / (l.fio2_avg / 100) END AS pf_raw
  FROM lab_averages l
  LEFT JOIN visit_drug_flags f ON f.person_id = l.person_id AND f.visit_occurrence_id = l.visit_occurrence_id
),
score_parts AS (
  SELECT person_id, visit_occurrence_id,
    CAST(round(CAST(CAST(map_raw AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS map_avg,
    CAST(round(CAST(CAST(pf_raw AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pao2_fio2_ratio,
    CAST(CASE WHEN pf_raw IS NULL THEN NULL WHEN pf_raw >= 400 THEN 0 WHEN pf_raw >= 300 THEN 1
      WHEN pf_raw >= 200 THEN 2 WHEN pf_raw >= 100 THEN 3 ELSE 4 END AS INTEGER) AS sofa_respiratory_score,
    CAST(CASE WHEN platelets_avg IS NULL THEN NULL WHEN platelets_avg >= 150 THEN 0 WHEN platelets_avg >= 100 THEN 1
      WHEN platelets_avg >= 50 THEN 2 WHEN platelets_avg >= 20 THEN 3 ELSE 4 END AS INTEGER) AS sofa_coagulation_score,
    CAST(CASE WHEN bilirubin_avg IS NULL THEN NULL WHEN bilirubin_avg < 1.2 THEN 0 WHEN bilirubin_avg < 2 THEN 1
      WHEN bilirubin_avg < 6 THEN 2 WHEN bilirubin_avg < 12 THEN 3 ELSE 4 END AS INTEGER) AS sofa_liver_score,
    CAST(NULL AS INTEGER) AS sofa_neurological_score,
    CAST(CASE
      WHEN map_raw IS NOT NULL THEN CASE
        WHEN map_raw >= 70 AND vaso = 0 THEN 0 WHEN map_raw >= 70 AND vaso = 1 THEN 2
        WHEN map_raw < 70 AND vaso = 0 THEN 1 WHEN map_raw < 70 AND vaso = 1 THEN 3 ELSE 2 END
      WHEN vaso = 1 THEN 2 END AS INTEGER) AS sofa_cardiovascular_score
  FROM score_inputs
),
organ_scores AS (
  SELECT *,
    CAST(COALESCE(sofa_respiratory_score, 0) + COALESCE(sofa_coagulation_score, 0)
      + COALESCE(sofa_liver_score, 0) + COALESCE(sofa_cardiovascular_score, 0) AS INTEGER) AS sofa_total_score,
    CAST((sofa_respiratory_score IS NOT NULL)::INTEGER + (sofa_coagulation_score IS NOT NULL)::INTEGER
      + (sofa_liver_score IS NOT NULL)::INTEGER + (sofa_cardiovascular_score IS NOT NULL)::INTEGER AS INTEGER)
      AS sofa_components_available
  FROM score_parts
),
organ_scores_banded AS (
  SELECT *, CASE WHEN sofa_total_score <= 6 THEN 'Low (0-6)' WHEN sofa_total_score <= 9 THEN 'Moderate (7-9)'
    WHEN sofa_total_score <= 12 THEN 'High (10-12)' ELSE 'Very High (13-16)' END AS sofa_severity_category
  FROM organ_scores
),
cohort_deaths AS (
  SELECT DISTINCT person_id, death_date FROM death
  WHERE death_date IS NOT NULL AND person_id IN (SELECT person_id FROM cohort_persons)
),
mortality AS (
  SELECT vd.person_id, vd.visit_occurrence_id,
    CAST(CASE WHEN d.death_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS died,
    d.death_date,
    CAST(CASE WHEN d.death_date IS NULL THEN NULL
      WHEN d.death_date BETWEEN vd.visit_ecmo_start_date AND vd.visit_ecmo_end_date + INTERVAL 30 DAY THEN 1
      ELSE 0 END AS INTEGER) AS died_within_30_days_of_ecmo
  FROM visit_demographics vd
  LEFT JOIN cohort_deaths d ON d.person_id = vd.person_id
),
cohort_wide AS (
  SELECT vd.person_id, vd.visit_occurrence_id, vd.patient_site, lb.site_description,
    vd.gender_concept_id, lb.gender, vd.race_concept_id, lb.race, vd.ethnicity_concept_id, lb.ethnicity,
    vd.age_at_admission, lb.age_category, vd.visit_start_date, vd.visit_ecmo_start_date,
    vd.visit_ecmo_end_date, vd.ecmo_duration_days, lb.ecmo_duration_category,
    la.bmi_avg, la.wbc_avg, la.lactate_avg, la.creatinine_avg, la.ferritin_avg, la.fibrin_avg, la.crp_avg,
    la.neutrophil_count_avg, la.lymphocyte_count_avg, la.neutrophil_lymphocyte_ratio,
    la.pao2_avg, la.fio2_avg, os.pao2_fio2_ratio, la.platelets_avg, la.bilirubin_avg,
    la.systolic_bp_avg, la.diastolic_bp_avg, os.map_avg,
    os.sofa_respiratory_score, os.sofa_coagulation_score, os.sofa_liver_score, os.sofa_neurological_score,
    os.sofa_cardiovascular_score, os.sofa_total_score, os.sofa_components_available,
    COALESCE(os.sofa_severity_category, 'Cannot Calculate') AS sofa_severity_category,
    df.received_norepinephrine, df.received_vasopressin, df.received_epinephrine, df.received_angiotensin_ii,
    df.received_any_vasopressor, df.received_succinylcholine, df.received_rocuronium, df.received_vecuronium,
    df.received_cisatracurium, df.received_hydrocortisone, df.received_methylprednisolone,
    df.received_dexamethasone, df.received_heparin, df.received_fentanyl, df.received_propofol,
    df.received_enoxaparin,
    CAST(COALESCE(vc.received_crrt, 0) AS INTEGER) AS received_crrt,
    md.died, md.death_date, md.died_within_30_days_of_ecmo
  FROM visit_demographics vd
  JOIN demographic_labels lb ON lb.person_id = vd.person_id AND lb.visit_occurrence_id = vd.visit_occurrence_id
  LEFT JOIN lab_averages la ON la.person_id = vd.person_id AND la.visit_occurrence_id = vd.visit_occurrence_id
  LEFT JOIN organ_scores_banded os ON os.person_id = vd.person_id AND os.visit_occurrence_id = vd.visit_occurrence_id
  LEFT JOIN visit_drug_flags df ON df.person_id = vd.person_id AND df.visit_occurrence_id = vd.visit_occurrence_id
  LEFT JOIN visit_crrt vc ON vc.person_id = vd.person_id AND vc.visit_occurrence_id = vd.visit_occurrence_id
  LEFT JOIN mortality md ON md.person_id = vd.person_id AND md.visit_occurrence_id = vd.visit_occurrence_id
)
