"""Opt-in MLlib solver for models with too many categories to build a covariance matrix."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.models.linear import NO_PENALTY, Formula, LinearModel, Penalty
from tripyard.models.moments import centred, profile_rows

MAX_ITERATIONS = 1_000
MAX_CATEGORIES = 1_000_000

# MLlib's encoders reject nulls and empty strings, so categories are prefixed and null maps to an unprefixed sentinel.
_MARK, _NULL = "=", "null"


def fit_iteratively(
    df: DataFrame,
    formula: Formula,
    penalty: Penalty = NO_PENALTY,
    weight: Column | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit the same model as ``LeastSquares.fit`` using L-BFGS over sparse vectors, without feature statistics.

    Each iteration scans the data. Raises ``ArithmeticError`` if the fit has not converged after ``max_iterations``.
    """
    categorical = formula.categorical
    weight = F.lit(1) if weight is None else weight
    if sum(df.select(name).distinct().count() for name in categorical) > MAX_CATEGORIES:
        raise ValueError(f"a model can hold {MAX_CATEGORIES} categories at most")
    profile = profile_rows(df, formula, weight)
    prepared_df = df.select(
        *(centred(name, mean).alias(name) for name, mean in profile.means.items()),
        *(
            F.coalesce(F.concat(F.lit(_MARK), name), F.lit(_NULL)).alias(name)
            for name in categorical
        ),
        weight.cast("double").alias("_weight"),
    )
    index_cols = [f"_{name}_index" for name in categorical]
    vector_cols = [f"_{name}_vector" for name in categorical]
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical),
                outputCols=index_cols,
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
            VectorAssembler(
                inputCols=[*formula.numeric, *vector_cols], outputCol="features"
            ),
        ]
    ).fit(prepared_df)
    encoded_df = encoder.transform(prepared_df)
    feature_means, label_sum_squares = encoded_df.agg(
        Summarizer.mean(F.col("features"), F.col("_weight")),
        F.sum(F.col("_weight") * F.col(formula.label) ** 2),
    ).first()

    # Rescale the penalties: MLlib halves the MSE and defines its ridge term for a label scaled to unit variance.
    lasso = penalty.l1 / (2 * profile.n_rows)
    ridge = penalty.l2 * (label_sum_squares / profile.n_rows) ** 0.5 / profile.n_rows
    regression = LinearRegression(
        labelCol=formula.label,
        weightCol="_weight",
        solver="l-bfgs",
        regParam=lasso + ridge,
        elasticNetParam=lasso / (lasso + ridge) if lasso else 0.0,
        maxIter=max_iterations,
        tol=1e-12,
    )
    model = regression.fit(encoded_df)
    if model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"the weights had not settled after {max_iterations} iterations"
        )
    coefficients = model.coefficients.toArray()
    categories = {
        name: [
            None if value == _NULL else value.removeprefix(_MARK) for value in labels
        ]
        for name, labels in zip(categorical, encoder.stages[0].labelsArray)
    }
    return LinearModel.from_weights(
        formula, profile.means, categories, coefficients, feature_means.toArray()
    )
