"""Two-way additive model that estimates subject effects while controlling for context effects."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    sqrt,
)

from mastline.operators.relational import join_dimension, union_all
from mastline.sources.storage import materialize, write_and_reload

_SUBJECT_KEY = ["problem", "subject"]
_CONTEXT_KEY = ["problem", "context"]


def compute_adjusted_means(
    observations: DataFrame, max_direct_subjects: int = 64, tolerance: float = 1e-10
) -> DataFrame:
    """Fit value = mean + a(subject) + b(context) by least squares, with a unit ridge penalty on every effect.

    Each `problem` is fitted independently and has at most one `value` per `subject` and `context`. Returns one
    row per subject with its number of `contexts`, its `raw_mean`, and mean + a as `adjusted_mean`.

    Given a, the optimal b for a context is sum(residuals) / (size + 1). Substituting this leaves one equation per
    subject, regardless of the number of contexts. If no problem exceeds `max_direct_subjects` subjects, the reduced
    system is aggregated in Spark and solved directly. Otherwise it is solved by matrix-free conjugate gradients.
    """
    observations = materialize(observations)
    subjects = observations.groupBy(_SUBJECT_KEY).agg(
        count("*").alias("contexts"), avg("value").alias("raw_mean")
    )
    mean = F.sum(col("contexts") * col("raw_mean")) / F.sum("contexts")
    problems = materialize(
        subjects.groupBy("problem").agg(
            mean.alias("mean"), count("*").alias("subjects")
        )
    )

    centred = join_dimension(observations, problems, "problem").select(
        *_SUBJECT_KEY, "context", (col("value") - col("mean")).alias("value")
    )
    use_direct_solver = problems.where(col("subjects") > max_direct_subjects).isEmpty()
    effects = (
        _solve_directly(centred)
        if use_direct_solver
        else _solve_iteratively(centred, tolerance)
    )
    return join_dimension(
        subjects.join(effects, _SUBJECT_KEY), problems, "problem"
    ).select(
        *_SUBJECT_KEY,
        "contexts",
        "raw_mean",
        (col("mean") + col("effect")).alias("adjusted_mean"),
    )


def _sum_context_residuals(df: DataFrame) -> DataFrame:
    """Sum `value` per subject after subtracting each context's fitted effect."""
    effects = df.groupBy(_CONTEXT_KEY).agg(
        (F.sum("value") / (count("*") + 1)).alias("effect")
    )
    return (
        join_dimension(df, effects, _CONTEXT_KEY)
        .groupBy(_SUBJECT_KEY)
        .agg(
            F.sum(col("value") - col("effect")).alias("value"),
            count("*").alias("contexts"),
        )
    )


def _solve_directly(centred: DataFrame) -> DataFrame:
    """Build and solve the reduced system, grouping contexts with the same subjects since they contribute equally."""
    coupling = (
        centred.groupBy(_CONTEXT_KEY)
        .agg(sort_array(collect_list("subject")).alias("members"))
        .groupBy("problem", "members")
        .agg((count("*") / (size("members") + 1)).alias("weight"))
        .withColumn("subject", explode("members"))
        .withColumn("partner", explode("members"))
        .groupBy(*_SUBJECT_KEY, "partner")
        .agg(F.sum("weight").alias("weight"))
    )

    def solve(system: pd.DataFrame) -> pd.DataFrame:
        rows = system[system.weight.isna()].set_index("subject")
        pairs = system[system.weight.notna()]
        matrix = np.diag(rows.contexts.to_numpy(float) + 1)
        matrix[
            rows.index.get_indexer(pairs.subject), rows.index.get_indexer(pairs.partner)
        ] -= pairs.weight
        return rows.assign(effect=np.linalg.solve(matrix, rows.value)).reset_index()[
            [*_SUBJECT_KEY, "effect"]
        ]

    schema = centred.select(*_SUBJECT_KEY, col("value").alias("effect")).schema
    return (
        union_all([_sum_context_residuals(centred), coupling])
        .groupBy("problem")
        .applyInPandas(solve, schema)
    )


def _solve_iteratively(
    centred: DataFrame, tolerance: float, max_iterations: int = 1_000
) -> DataFrame:
    """Solve all problems at once by conjugate gradients, preconditioned by each subject's number of contexts.

    All eigenvalues of the system are at least 1, so the residual norm bounds the error of every effect.
    """
    effect, residual, direction, scale, matvec = map(
        col, ["effect", "residual", "direction", "scale", "image"]
    )
    observations = write_and_reload(centred, "observations")
    initial_state = _sum_context_residuals(observations).selectExpr(
        *_SUBJECT_KEY,
        "contexts + 1 AS scale",
        "0D AS effect",
        "value AS residual",
        "0D AS direction",
    )
    state = write_and_reload(initial_state, "effects")
    previous_rho = initial_norm = None
    for _ in range(max_iterations):
        residual_norm, rho = state.agg(
            sqrt(F.sum(residual**2)), F.sum(residual**2 / scale)
        ).first()
        initial_norm = initial_norm or residual_norm
        if residual_norm <= max(tolerance, initial_norm * 1e-15):
            return state.select(*_SUBJECT_KEY, "effect")

        beta = rho / previous_rho if previous_rho else 0.0
        updated = state.withColumn("direction", residual / scale + beta * direction)
        joined = join_dimension(
            observations.drop("value"),
            updated.select(*_SUBJECT_KEY, direction.alias("value")),
            _SUBJECT_KEY,
        )
        matvec_df = updated.join(
            _sum_context_residuals(joined), _SUBJECT_KEY
        ).withColumn("image", col("value") + direction)
        matvec_df = write_and_reload(matvec_df.drop("value", "contexts"), "effects")

        alpha = rho / matvec_df.agg(F.sum(direction * matvec)).first()[0]
        state = matvec_df.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        previous_rho = rho
    raise ArithmeticError(f"the effects did not converge in {max_iterations} steps")
