"""Raw observational-health warehouse tables (common-data-model shaped).

Each table is one Parquet dataset ``<base>/<name>.parquet``. Reading is lazy: only
the columns and rows a plan needs reach the scan (column pruning and predicate
pushdown happen in Catalyst).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, DT, TS = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                      T.DateType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column layout of each input table.
SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(("person_id", L), ("gender_concept_id", L), ("year_of_birth", I),
                      ("month_of_birth", I), ("race_concept_id", L),
                      ("ethnicity_concept_id", L), ("person_source_value", S),
                      ("gender_source_value", S), ("src_name", S)),
    "visit_occurrence": _schema(("visit_occurrence_id", L), ("person_id", L),
                                ("visit_concept_id", L), ("visit_start_date", DT),
                                ("visit_start_datetime", TS), ("visit_end_date", DT),
                                ("visit_end_datetime", TS), ("visit_type_concept_id", L),
                                ("src_name", S)),
    "condition_occurrence": _schema(("condition_occurrence_id", L), ("person_id", L),
                                    ("condition_concept_id", L), ("condition_start_date", DT),
                                    ("condition_start_datetime", TS),
                                    ("condition_end_date", DT), ("visit_occurrence_id", L),
                                    ("condition_source_value", S)),
    "procedure_occurrence": _schema(("procedure_occurrence_id", L), ("person_id", L),
                                    ("procedure_concept_id", L), ("procedure_date", DT),
                                    ("procedure_datetime", TS), ("visit_occurrence_id", L),
                                    ("quantity", I), ("procedure_source_value", S)),
    "measurement": _schema(("measurement_id", L), ("person_id", L),
                           ("measurement_concept_id", L), ("measurement_date", DT),
                           ("measurement_datetime", TS), ("value_as_number", D),
                           ("unit_source_value", S), ("value_source_value", S),
                           ("visit_occurrence_id", L)),
    "drug_exposure": _schema(("drug_exposure_id", L), ("person_id", L), ("drug_concept_id", L),
                             ("drug_exposure_start_date", DT),
                             ("drug_exposure_start_datetime", TS),
                             ("drug_exposure_end_date", DT), ("visit_occurrence_id", L),
                             ("quantity", D), ("route_source_value", S),
                             ("drug_source_value", S), ("sig", S)),
    "death": _schema(("person_id", L), ("death_date", DT), ("death_datetime", TS),
                     ("death_type_concept_id", L), ("cause_concept_id", L), ("src_name", S)),
    "code_sets": _schema(("set_name", S), ("domain_id", S), ("concept_id", L),
                         ("concept_name", S)),
}

TABLES = tuple(SCHEMAS)
EVENT_TABLES = ("condition_occurrence", "procedure_occurrence", "measurement",
                "drug_exposure", "death")

# Event id column of each table that has one.
ID_COLUMNS = {
    "person": "person_id",
    "visit_occurrence": "visit_occurrence_id",
    "condition_occurrence": "condition_occurrence_id",
    "procedure_occurrence": "procedure_occurrence_id",
    "measurement": "measurement_id",
    "drug_exposure": "drug_exposure_id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table and project it onto its declared columns and types."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_omop(spark: SparkSession, base: str, names=TABLES) -> dict[str, DataFrame]:
    """All input tables of a warehouse folder, keyed by table name."""
    return {n: load_table(spark, base, n) for n in names}
