"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

A warehouse folder holds one Parquet dataset per input table (``person.parquet``,
``measurement.parquet``, ...). These are the entry points a scheduler or notebook
calls; the building blocks live in the sub-packages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans.wide import KEYS, CohortBuild


def _build(spark: SparkSession, base: str) -> CohortBuild:
    return CohortBuild.from_path(spark, base)


# -- cohort ------------------------------------------------------------------
def cohort_persons(spark: SparkSession, base: str) -> DataFrame:
    """Persons with a qualifying respiratory-failure condition and a support procedure."""
    return _build(spark, base).persons


def index_visits(spark: SparkSession, base: str) -> DataFrame:
    """First/last support date and run length per visit of a cohort person."""
    return _build(spark, base).index


def visit_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Site, sex, race, ethnicity, visit start and age for each index visit."""
    return _build(spark, base).demographics


def demographic_labels(spark: SparkSession, base: str) -> DataFrame:
    """Readable demographic labels and age/duration bands per index visit."""
    return _build(spark, base).labels()


def lab_averages(spark: SparkSession, base: str) -> DataFrame:
    """Rounded lab and vital averages per index visit with qualifying rows."""
    return _build(spark, base).labs


def visit_drug_flags(spark: SparkSession, base: str) -> DataFrame:
    """0/1 medication-group flags per index visit that received a listed drug."""
    return _build(spark, base).drug_flags


def visit_crrt(spark: SparkSession, base: str) -> DataFrame:
    """Renal-replacement flag per index visit."""
    return _build(spark, base).crrt()


def organ_scores(spark: SparkSession, base: str) -> DataFrame:
    """Pressure, oxygenation ratio, organ scores, total and severity per visit with labs."""
    return _build(spark, base).scores()


def mortality(spark: SparkSession, base: str) -> DataFrame:
    """Death flag, date and death within the support window plus 30 days."""
    return _build(spark, base).mortality()


def cohort_wide(spark: SparkSession, base: str) -> DataFrame:
    """The 63-column wide cohort table, one row per visit and distinct death date."""
    return _build(spark, base).wide()


def cohort_wide_earliest_death(spark: SparkSession, base: str) -> DataFrame:
    """The wide table with each person's earliest death record: one row per visit."""
    return _build(spark, base).wide(death_policy="earliest")


def site_patient_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cohort patients and supported visits per stored site value."""
    demo = _build(spark, base).demographics
    return (demo.groupBy("patient_site")
            .agg(F.countDistinct("person_id").alias("patients"),
                 F.countDistinct(*KEYS).alias("visits")))


def severity_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each severity band over supported visits ('Cannot Calculate'
    for visits without labs)."""
    from .prep.frame import value_counts

    b = _build(spark, base)
    sev = (b.demographics.select(*KEYS)
           .join(b.scores().select(*KEYS, "sofa_severity_category"), KEYS, "left")
           .select(F.coalesce("sofa_severity_category", F.lit("Cannot Calculate"))
                   .alias("sofa_severity_category")))
    return value_counts(sev, "sofa_severity_category")


# -- cohort frame preparation --------------------------------------------------
ROW_KEY = ["person_id", "visit_occurrence_id", "death_date"]
LABEL = "died"

# Identifier, date and secondary-outcome columns removed before modelling (a writer
# index column is listed too; names not present are ignored).
MODEL_DROP = ["visit_occurrence_id", "death_date", "died_within_30_days_of_ecmo",
              "visit_start_date", "visit_ecmo_start_date", "visit_ecmo_end_date", "Unnamed: 0"]


def cohort_frame(spark: SparkSession, base: str) -> DataFrame:
    """The wide cohort table as the frame that preparation steps read.

    Written once to the shared checkpoint folder: preparation steps make several
    passes (statistics, then a transform), and each pass then reads the stored
    table instead of re-running the cohort build.
    """
    from .session import checkpoint_dir
    checkpoint_dir(spark)
    return cohort_wide(spark, base).checkpoint(eager=True)


def drop_model_columns(spark: SparkSession, base: str) -> DataFrame:
    """The cohort frame without identifier, date and secondary-outcome columns."""
    from .prep.frame import drop_columns
    return drop_columns(cohort_frame(spark, base), MODEL_DROP)


def null_fraction_report(spark: SparkSession, base: str) -> DataFrame:
    """Null share of every cohort column and whether it survives the 10 % rule."""
    from .prep.frame import null_fraction_report as report
    return report(cohort_frame(spark, base), 0.1)


def drop_sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    """The cohort frame without columns whose null share exceeds 10 %."""
    from .prep.frame import drop_sparse_columns as prune
    return prune(cohort_frame(spark, base), 0.1)[0]


def encode_labels_cell(spark: SparkSession, base: str) -> DataFrame:
    """Every text cell of the cohort frame replaced by 0 (null stays null)."""
    from .prep.frame import encode_cell
    return encode_cell(cohort_frame(spark, base))


def encode_labels_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Each text column replaced by its value's rank among the sorted distinct values."""
    from .prep.frame import encode_ordinal
    return encode_ordinal(cohort_frame(spark, base))


def correlation_long(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of all numeric cohort columns."""
    from .prep.frame import numeric_columns
    from .prep.matrix import correlation_long as corr
    f = cohort_frame(spark, base)
    return corr(f, numeric_columns(f, exclude=KEYS))


def require_bmi(spark: SparkSession, base: str) -> DataFrame:
    """Cohort rows with a body-mass-index average."""
    from .prep.frame import require_non_null
    return require_non_null(cohort_frame(spark, base), ["bmi_avg"])


def obese_flag(spark: SparkSession, base: str) -> DataFrame:
    """Obesity flag (BMI >= 30) per cohort row."""
    from .prep.frame import obese_flag as flag
    return flag(cohort_frame(spark, base)).select(*ROW_KEY, "obese")


DESIGN_FACTORS = ["gender", "age_category", "sofa_severity_category"]
DESIGN_NUMBERS = ["age_at_admission", "ecmo_duration_days", "bmi_avg", "pao2_avg", "received_crrt"]


def design_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Numeric design matrix: first factor one-hot, later factors less a reference level."""
    from .prep.matrix import design_matrix as dm
    return dm(cohort_frame(spark, base), ROW_KEY, LABEL, DESIGN_FACTORS, DESIGN_NUMBERS)


def top_n_rows(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    """The first n cohort rows by key, the rows a model explanation reads."""
    from .prep.frame import top_n
    order = [F.col(k).asc_nulls_first() for k in ROW_KEY]
    return top_n(cohort_frame(spark, base), order, n)


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded 70/30 split of the cohort frame, stratified by death."""
    from .prep.split import stratified_split as split
    f = cohort_frame(spark, base)
    return split(f, LABEL, ROW_KEY, 0.3, seed).select(*ROW_KEY, LABEL, "part")


def contiguous_folds(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width folds over the cohort frame in key order."""
    from .prep.split import contiguous_folds as folds
    return folds(cohort_frame(spark, base), ROW_KEY, 10).select(*ROW_KEY, "fold")


def stratified_folds(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Five seeded folds, each with the cohort's death share."""
    from .prep.split import stratified_folds as folds
    return folds(cohort_frame(spark, base), LABEL, ROW_KEY, 5, seed).select(*ROW_KEY, LABEL, "fold")


def group_folds(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Ten seeded folds keeping each person's visits together."""
    from .prep.split import group_folds as folds
    return folds(cohort_frame(spark, base), "person_id", 10, seed).select(*ROW_KEY, "fold")


SCALE_FEATURES = ["bmi_avg", "pao2_avg", "platelets_avg", "age_at_admission"]


def standard_scale(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Features centred and scaled with train-part mean and population sd."""
    from .prep.scale import standard_scale as scale
    from .prep.split import stratified_split as split
    f = cohort_frame(spark, base).dropna(subset=SCALE_FEATURES)
    parts = split(f, LABEL, ROW_KEY, 0.3, seed).select(*ROW_KEY, "part", *SCALE_FEATURES)
    parts = parts.checkpoint(eager=True)
    return scale(parts, SCALE_FEATURES, fit_on=F.col("part") == "train")


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weight per death label."""
    from .prep.frame import class_weights as weights
    return weights(cohort_frame(spark, base), LABEL)


def undersample(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """The smaller death class whole plus as many seeded rows of the larger."""
    from .prep.split import undersample as under
    return under(cohort_frame(spark, base), LABEL, ROW_KEY, seed).select(*ROW_KEY, LABEL)


def oversample(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """All rows plus seeded copies of the smaller class up to the larger count."""
    from .prep.split import oversample as over
    return over(cohort_frame(spark, base), LABEL, ROW_KEY, seed).select(*ROW_KEY, "copy", LABEL)


# -- input checks and cleaning ------------------------------------------------
def omop_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts, distinct rows, distinct persons and null visit keys per table."""
    from .plans.quality import table_counts
    from .sources.omop import load_omop
    return table_counts(load_omop(spark, base))


def event_dedup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write a de-duplicated copy of every event table; return the measurement one.

    Each copy is written as Parquet under ``out_dir`` (a new run folder under the
    shared checkpoint folder by default) and read back from there.
    """
    from .plans.quality import dedup_rows
    from .session import run_folder
    from .sources.omop import EVENT_TABLES, load_table
    out = out_dir or run_folder(spark, "event-dedup")
    for name in EVENT_TABLES:
        dedup_rows(load_table(spark, base, name)).write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/measurement")


def raw_input_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine bad event rows with a reason; write kept and quarantined rows.

    Reasons, first match wins: missing_person, null_visit, orphan_visit,
    repeated_row (second and later copies). Kept rows go to ``<out>/kept/<table>``,
    quarantined rows with a ``reason`` column to ``<out>/quarantine/<table>``.
    Returns the count per (table, reason).
    """
    from .plans.quality import (VALIDATED_TABLES, classify_distinct, kept_rows,
                                quarantine_summary, quarantined_rows)
    from .session import run_folder
    from .sources.omop import load_table
    out = out_dir or run_folder(spark, "input-validation")
    person = load_table(spark, base, "person")
    visits = load_table(spark, base, "visit_occurrence")
    classified = {}
    for name in VALIDATED_TABLES:
        c = classify_distinct(name, load_table(spark, base, name), person, visits)
        c.write.mode("errorifexists").parquet(f"{out}/classified/{name}")
        c = spark.read.parquet(f"{out}/classified/{name}")
        kept_rows(c).write.mode("errorifexists").parquet(f"{out}/kept/{name}")
        quarantined_rows(c).write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        classified[name] = c
    return quarantine_summary(classified)


def filter_code_set(spark: SparkSession, base: str) -> DataFrame:
    """Distinct measurement rows whose concept is in a lab_* code set."""
    from .operators.codesets import CodeSets
    from .plans.quality import listed_lab_rows
    from .sources.omop import load_table
    codes = CodeSets.from_table(load_table(spark, base, "code_sets"))
    return listed_lab_rows(load_table(spark, base, "measurement"), codes)


def qualifying_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Listed, present, positive lab rows of cohort index visits, each id once."""
    from .plans import labs
    b = _build(spark, base)
    rows = labs.qualifying_rows(b.tables["measurement"], b.codes)
    keys = b.index.select(*KEYS)
    rows = rows.join(F.broadcast(keys) if b.index_small else keys, KEYS, "left_semi")
    return labs.dedup_measurements(rows).select(
        "measurement_id", "person_id", "visit_occurrence_id", "measurement_concept_id",
        "value_as_number", "measurement_date")


def approx_lab_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 1st/99th percentiles of each lab's positive values."""
    from .operators.codesets import CodeSets
    from .plans.quality import lab_percentiles
    from .sources.omop import load_table
    cs = load_table(spark, base, "code_sets")
    return lab_percentiles(load_table(spark, base, "measurement"), cs, CodeSets.from_table(cs))


def cohort_extract_roundtrip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide table as a header CSV extract, read it back with the declared
    schema, and report per row whether every value survived."""
    from .session import run_folder
    from .sources.extract import read_extract, write_extract
    out = out_dir or run_folder(spark, "cohort-extract")
    wide = cohort_frame(spark, base)
    write_extract(wide, f"{out}/cohort_wide_csv")
    back = read_extract(spark, f"{out}/cohort_wide_csv", wide.schema)
    a = wide.alias("a")
    b = back.alias("b")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in ROW_KEY]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    same = F.lit(True)
    for c in wide.columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    j = a.join(b, cond, "full_outer")
    key = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in ROW_KEY]
    matched = F.col("a.person_id").isNotNull() & F.col("b.person_id").isNotNull()
    return j.select(*key, (matched & same).alias("rows_equal"))


def cohort_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Persons and visits that remain after each selection step."""
    from .plans.reports import attrition
    return attrition(_build(spark, base))


def measurement_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Patients and visits with a usable value, for every measurement code."""
    from .plans.reports import measurement_coverage as coverage
    return coverage(_build(spark, base))


def cohort_baseline_table(spark: SparkSession, base: str) -> DataFrame:
    """Baseline characteristics of all supported visits, split by outcome."""
    from .plans.reports import baseline_table
    from .session import checkpoint_dir
    checkpoint_dir(spark)
    return baseline_table(cohort_wide_earliest_death(spark, base).checkpoint(eager=True))


def cohort_ordered_extract(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide table ordered by patient and visit, and return each row's place in it.

    Every run writes a whole new extract; ``out_dir`` must not exist yet.
    """
    from .session import run_folder
    from .sources.extract import read_positions, write_ordered
    out = out_dir or run_folder(spark, "ordered-extract")
    write_ordered(cohort_wide(spark, base), ROW_KEY, out)
    return read_positions(spark, out).select("position", *ROW_KEY, LABEL)


def daily_organ_scores(spark: SparkSession, base: str) -> DataFrame:
    """Organ-failure scores for every visit and day of support."""
    from .plans.daily import daily_organ_scores as scores
    return scores(_build(spark, base))


def survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of patients alive on each day since support began, overall and by severity."""
    from .plans.survival import survival_curve as curve
    return curve(_build(spark, base))


def recovered_support_visits(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stays of support procedures that were recorded without a visit id.

    Writes the procedure table with recovered ids filled in to ``procedure_occurrence`` under
    ``out_dir``, and procedures without exactly one matching stay to ``unresolved``.
    """
    from .plans.recovery import recovered_visits, with_recovered_visits
    from .session import run_folder
    out = out_dir or run_folder(spark, "recovered-visits")
    build = _build(spark, base)
    recovered_visits(build).write.parquet(f"{out}/matches")
    matches = spark.read.parquet(f"{out}/matches")
    with_recovered_visits(build.tables["procedure_occurrence"], matches).write.parquet(f"{out}/procedure_occurrence")
    matches.where("matching_stays != 1").write.parquet(f"{out}/unresolved")
    return matches


def cohort_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Standardised differences between the own cohort and that of a second network."""
    from .plans.comparison import compare_cohorts
    from .session import checkpoint_dir
    from .sources.omop import load_table
    checkpoint_dir(spark)
    own = cohort_wide_earliest_death(spark, base).checkpoint(eager=True)
    other = load_table(spark, base, "external_cohort").dropDuplicates(["visit_occurrence_id"])
    return compare_cohorts(own, other, KEYS)


# -- modelling -------------------------------------------------------------------
# Fits run from this many driver threads; Spark ML fits are latency-bound on small
# frames, so more threads than cores keeps the executors busy.
MODEL_PARALLELISM = 16
FAMILIES = ["svm", "rf", "gbt", "mlp"]

_STUDIES: dict = {}


def _content(frame: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes, which change when the rows do."""
    return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)"))).first())


def internal_study(spark: SparkSession, base: str, seed: int = 42):
    """The internal-validation study over a warehouse folder. Jobs share its fitted models
    as long as the application runs and the folder's cohort has the same rows."""
    from .modeling.workflows import InternalStudy
    wide = cohort_frame(spark, base)
    k = (spark.sparkContext.applicationId, base, seed)
    content = _content(wide)
    if k not in _STUDIES or _STUDIES[k][0] != content:
        _STUDIES[k] = content, InternalStudy(wide, seed=seed, parallelism=MODEL_PARALLELISM)
    return _STUDIES[k][1]


def lasso_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """L1 linear fit (alpha 1) of death on unscaled features; selected flags."""
    return internal_study(spark, base).coefficients


def _family_scores(family: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return internal_study(spark, base).scores(family)
    job.__name__ = f"{family}_scores"
    job.__doc__ = f"Held-out scores of the tuned {family} pipeline."
    return job


svm_scores = _family_scores("svm")
rf_scores = _family_scores("rf")
gbt_scores = _family_scores("gbt")
mlp_scores = _family_scores("mlp")


def random_search_cv(spark: SparkSession, base: str) -> DataFrame:
    """Seeded random search per family scored by 5-fold ROC AUC; best refitted."""
    return internal_study(spark, base).search_table(FAMILIES)


def nested_cv(spark: SparkSession, base: str) -> DataFrame:
    """Five outer folds around the random search; AUC per fold, mean and sd."""
    return internal_study(spark, base).nested_table(FAMILIES)


def champion_by_nested_mean(spark: SparkSession, base: str) -> DataFrame:
    """Family with the best nested-CV mean AUC (ties: fixed family order)."""
    from .evaluate.report import champion
    nested = nested_cv(spark, base).where(F.col("outer_fold") == -1)
    return champion(nested.select(F.col("family").alias("model"), "auc"), FAMILIES)


def _internal_predictions(spark: SparkSession, base: str) -> DataFrame:
    from .modeling.workflows import predictions_of
    st = internal_study(spark, base)
    return predictions_of({f: st.scores(f) for f in FAMILIES}).checkpoint(eager=True)


def internal_champion(spark: SparkSession, base: str) -> str:
    """Family with the largest held-out AUC (ties: fixed order svm, rf, gbt, mlp)."""
    from .evaluate import curves
    from .evaluate.report import champion
    row = champion(curves.roc_auc(_internal_predictions(spark, base)), FAMILIES).first()
    return row["champion"] if row else FAMILIES[0]


def internal_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole internal validation: held-out AUC, AP and accuracy per family, nested
    mean and sd, and the champion. Writes classification reports, ROC and PR points
    per family and the fitted champion pipeline under ``out_dir``."""
    from .evaluate import curves, report
    from .modeling.workflows import family_metrics
    from .session import run_folder
    out = out_dir or run_folder(spark, "internal-validation")
    preds = _internal_predictions(spark, base)
    report.classification_report(report.confusion_matrix(preds)).write.parquet(f"{out}/classification_report")
    curves.roc_points(preds).write.parquet(f"{out}/roc_points")
    curves.pr_points(preds).write.parquet(f"{out}/pr_points")
    best = internal_champion(spark, base)
    internal_study(spark, base).search(best).model.write().overwrite().save(f"{out}/champion_model")
    nested = nested_cv(spark, base).where(F.col("outer_fold") == -1).select(
        F.col("family").alias("model"), F.col("auc").alias("nested_mean_auc"),
        F.col("sd").alias("nested_sd_auc"))
    m = family_metrics(preds).join(nested, "model", "left")
    return m.select(F.col("model").alias("family"), "test_auc", "test_ap", "accuracy",
                    "nested_mean_auc", "nested_sd_auc", (F.col("model") == best).alias("champion"))


def model_persistence(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Save the champion pipeline, load it back, and compare held-out scores."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from .session import run_folder
    st = internal_study(spark, base)
    model = st.search(internal_champion(spark, base)).model
    path = f"{out_dir or run_folder(spark, 'model-persistence')}/champion"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    p1 = model.transform(st.test).select(*ROW_KEY, vector_to_array("probability")[1].alias("saved"))
    p2 = loaded.transform(st.test).select(*ROW_KEY, vector_to_array("probability")[1].alias("loaded"))
    from .operators.joins import join_on_key
    j = join_on_key(p1, p2, ROW_KEY)
    return j.select(*ROW_KEY, "saved", "loaded", (F.col("saved") == F.col("loaded")).alias("identical"))


def shapley_sampled(spark: SparkSession, base: str, n_rows: int = 200, n_background: int = 100,
                    n_permutations: int = 10, seed: int = 42) -> DataFrame:
    """Sampled Shapley values of the champion for the first held-out rows against a
    seeded background sample of training rows."""
    from .explain.shapley import shapley_values
    from .prep.split import seeded_rank
    st = internal_study(spark, base, seed)
    model = st.search(internal_champion(spark, base)).model
    order = [F.col(k).asc_nulls_first() for k in ROW_KEY]
    explained = st.test.orderBy(*order).limit(n_rows)
    background = seeded_rank(st.train, ROW_KEY, seed).where(F.col("__rank") <= n_background)
    return shapley_values(model, explained, background, ROW_KEY, st.features, n_permutations, seed)


def shap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute Shapley value per feature with its importance rank."""
    from .explain.shapley import shap_summary as summary
    return summary(shapley_sampled(spark, base).checkpoint(eager=True))


def shap_dependence(spark: SparkSession, base: str) -> DataFrame:
    """Feature value against Shapley value for the LASSO-selected features."""
    from .explain.shapley import shap_dependence as dependence
    from .modeling.lasso import selected_features
    return dependence(shapley_sampled(spark, base), selected_features(lasso_coefficients(spark, base)))


# -- the comparison study ------------------------------------------------------
def comparison_frame(spark: SparkSession, base: str, imputed: bool = False):
    """Model frame of the comparison jobs and its contiguous folds.

    Without ``imputed``: the cohort model frame (text encoded, sparse columns and
    incomplete rows dropped). With it: rows with BMI, forest-imputed, obesity flag,
    and the numeric design matrix.
    """
    from .modeling.frame import ModelFrame, build_model_frame
    from .modeling.workflows import contiguous_fold_table
    wide = cohort_frame(spark, base)
    folds = contiguous_fold_table(wide, ROW_KEY)
    if not imputed:
        return build_model_frame(wide), folds
    from .prep.frame import obese_flag as flag, require_non_null
    from .prep.impute import forest_impute as impute
    from .prep.matrix import design_matrix as dm
    f = require_non_null(wide, ["bmi_avg"])
    cols = [c for c, t in f.dtypes if c not in ROW_KEY and c not in (LABEL, "died_within_30_days_of_ecmo")
            and t in ("int", "bigint", "double", "string")]
    f = flag(impute(f, ROW_KEY, cols)).checkpoint(eager=True)
    numbers = [c for c, t in f.dtypes if c not in ROW_KEY and c != LABEL and c not in
               ("died_within_30_days_of_ecmo", "visit_occurrence_id")
               and t in ("int", "bigint", "double") and c not in DESIGN_FACTORS]
    codes = [c for c in numbers if c.endswith("_concept_id")]
    matrix = dm(f, ROW_KEY, LABEL, [*DESIGN_FACTORS, *codes], [c for c in numbers if c not in codes])
    features = [c for c in matrix.columns if c not in ROW_KEY and c != LABEL]
    return ModelFrame(matrix.checkpoint(eager=True), features, list(ROW_KEY), LABEL), folds


def _comparison(spark: SparkSession, base: str, imputed: bool = False):
    from .modeling.workflows import ComparisonStudy
    mf, folds = comparison_frame(spark, base, imputed)
    return ComparisonStudy(mf, folds, parallelism=MODEL_PARALLELISM)


def lasso_logit_cv(spark: SparkSession, base: str) -> DataFrame:
    """L1 logistic fit with the penalty chosen by 10-fold cross-validated deviance."""
    return _comparison(spark, base).selection(spark)


def lasso_path(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients at every penalty of the L1 logistic path, and which penalty was chosen."""
    return _comparison(spark, base).path_table(spark)


def logit_scores(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of an unpenalised logistic regression on the selected features."""
    from .modeling.crossval import COMPARISON_MODELS
    oof = _comparison(spark, base).oof({"logit": COMPARISON_MODELS["logit"]})
    return oof.select(*ROW_KEY, "fold", "died", "probability")


def gbt_deep_scores(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of boosted trees in a shallow and a deep setting."""
    from .modeling.crossval import COMPARISON_MODELS
    models = {"shallow": COMPARISON_MODELS["gbt"], "deep": COMPARISON_MODELS["xgb"]}
    oof = _comparison(spark, base).oof(models)
    return oof.select(*ROW_KEY, F.col("model").alias("setting"), "fold", "died", "probability")


def cv_oof(spark: SparkSession, base: str) -> DataFrame:
    """Ten-fold out-of-fold predictions of the four comparison models."""
    return _comparison(spark, base).oof()


def first_day_risk(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold risk of death from what was known by the end of the first support day.

    Writes ROC area and average precision over all stays under ``out_dir``.
    """
    from .evaluate import curves
    from .modeling.first_day import filled_forest_scores
    from .plans.first_day import first_day_features
    from .prep.split import group_folds as folds
    from .session import run_folder
    out = out_dir or run_folder(spark, "first-day-risk")
    stays, features = first_day_features(_build(spark, base))
    data = folds(stays.checkpoint(eager=True), "person_id", 10).checkpoint(eager=True)
    scored = filled_forest_scores(data, KEYS, features, LABEL, "fold", parallelism=MODEL_PARALLELISM)
    preds = scored.select(F.lit("first_day").alias("model"), F.col(LABEL).alias("label"), F.col("probability").alias("score"))
    curves.roc_auc(preds).write.parquet(f"{out}/roc_auc")
    curves.average_precision(preds).write.parquet(f"{out}/average_precision")
    return scored.select(*KEYS, "fold", LABEL, "probability")


# Columns the forest-imputation job reports (all numeric and text columns are imputed).
IMPUTE_REPORT = ["bmi_avg", "pao2_avg", "gender"]


def forest_impute(spark: SparkSession, base: str) -> DataFrame:
    """The cohort frame with missing cells filled by iterative forest imputation;
    reports the key and ``IMPUTE_REPORT`` columns."""
    from .prep.impute import forest_impute as impute
    wide = cohort_frame(spark, base)
    cols = [c for c, t in wide.dtypes if c not in ROW_KEY and c not in (LABEL, "died_within_30_days_of_ecmo")
            and t in ("int", "bigint", "double", "string")]
    return impute(wide, ROW_KEY, cols).select(*ROW_KEY, *IMPUTE_REPORT)


def comparison_study_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Model matrix of the comparison study, one row for each cell."""
    from .prep.study_matrix import study_matrix
    return study_matrix(cohort_frame(spark, base), ROW_KEY, [LABEL, "died_within_30_days_of_ecmo"])


def model_comparison_cv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Whole comparison: BMI filter, imputation, design matrix, L1 selection, four
    models over ten contiguous folds; writes fold AUCs, pooled ROC points and box-plot
    data, and returns the fold summary per model."""
    from .evaluate import curves, report
    from .session import run_folder
    out = out_dir or run_folder(spark, "model-comparison")
    oof = _comparison(spark, base, imputed=True).oof().checkpoint(eager=True)
    preds = oof.select("model", "fold", F.col("died").alias("label"), F.col("probability").alias("score"))
    fold_auc = curves.roc_auc_auto(preds, by=["model", "fold"]).select("model", "fold", "auc")
    fold_auc = fold_auc.checkpoint(eager=True)
    fold_auc.write.parquet(f"{out}/fold_auc")
    curves.roc_points(preds).write.parquet(f"{out}/pooled_roc")
    report.tukey_five_numbers(fold_auc).write.parquet(f"{out}/boxplot")
    return report.fold_summary(fold_auc)
