"""Model-agnostic Shapley values of a fitted pipeline, computed as a Spark job.

For each explained row x, seeded feature permutations and every background row b,
the job builds the p + 1 hybrid rows that switch features from b to x one at a time
in permutation order, scores all hybrids with the model, and credits each feature
with the change in P(label = 1) when it switched. Averaging over permutations and
background rows gives the sampled Shapley value. Because every permutation uses
all background rows, the values of a row always sum to f(x) - mean_b f(b).

Explained rows, background rows and permutations are bounded parameters (a few
hundred rows); the hybrid rows are generated inside tasks by ``explode`` and scored
by the model's own ``transform``.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_on_key


def permutations(p: int, n: int, seed: int) -> list[list[int]]:
    """``n`` seeded permutations of range(p), in antithetic pairs (each followed by
    its reverse), which lowers the variance of the estimate."""
    rng = random.Random(seed)
    out = []
    while len(out) < n:
        perm = list(range(p))
        rng.shuffle(perm)
        out.append(perm)
        if len(out) < n:
            out.append(perm[::-1])
    return out


def shapley_values(model, explained: DataFrame, background: DataFrame, key: Sequence[str],
                   features: Sequence[str], n_permutations: int = 10, seed: int = 42) -> DataFrame:
    """Long table (key..., feature, feature_value, shap_value) for class 1.

    ``model`` is a fitted pipeline whose input columns are ``features`` and whose
    output has a ``probability`` vector.
    """
    feats = list(features)
    p = len(feats)
    bg_rows = [[float(r[f]) for f in feats] for r in background.select(*feats).collect()]
    perms = permutations(p, n_permutations, seed)
    position = [[perm.index(j) for j in range(p)] for perm in perms]
    bg_lit = F.array(*[F.array(*[F.lit(v) for v in row]) for row in bg_rows])
    pos_lit = F.array(*[F.array(*[F.lit(v) for v in row]) for row in position])
    perm_lit = F.array(*[F.array(*[F.lit(v) for v in row]) for row in perms])
    base = explained.select(*key, *[F.col(f).cast("double").alias(f) for f in feats])
    grid = (base
            .withColumn("__m", F.explode(F.sequence(F.lit(0), F.lit(len(perms) - 1))))
            .withColumn("__b", F.explode(F.sequence(F.lit(0), F.lit(len(bg_rows) - 1))))
            .withColumn("__k", F.explode(F.sequence(F.lit(0), F.lit(p)))))
    hybrid_cols = []
    for j, f in enumerate(feats):
        switched = F.element_at(F.element_at(pos_lit, F.col("__m") + 1), j + 1) < F.col("__k")
        bg_value = F.element_at(F.element_at(bg_lit, F.col("__b") + 1), j + 1)
        hybrid_cols.append(F.when(switched, F.col(f)).otherwise(bg_value).alias(f))
    hybrids = grid.select(*key, "__m", "__b", "__k", *hybrid_cols)
    scored = model.transform(hybrids).select(*key, "__m", "__b", "__k",
                                             vector_to_array("probability")[1].alias("__f"))
    w = Window.partitionBy(*key, "__m", "__b").orderBy("__k")
    steps = (scored.withColumn("__prev", F.lag("__f").over(w))
             .where(F.col("__k") > 0)
             .select(*key, F.element_at(F.element_at(perm_lit, F.col("__m") + 1), F.col("__k"))
                     .alias("__j"), (F.col("__f") - F.col("__prev")).alias("__d")))
    phi = steps.groupBy(*key, "__j").agg(F.avg("__d").alias("shap_value"))
    names = F.array(*[F.lit(f) for f in feats])
    values = base.select(*key, F.posexplode(F.array(*[F.col(f) for f in feats])).alias("__j", "feature_value"))
    return (join_on_key(phi, values, [*key, "__j"])
            .select(*key, F.element_at(names, F.col("__j") + 1).alias("feature"),
                    "feature_value", "shap_value"))


def shap_summary(values: DataFrame) -> DataFrame:
    """Mean |Shapley value| per feature and its rank (1 = largest; ties by name)."""
    s = values.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs"))
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), F.col("feature")))
    return s.select("feature", "mean_abs", rank.cast("int").alias("rank"))


def shap_dependence(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature value against Shapley value for the listed features."""
    return values.where(F.col("feature").isin(list(features)))
