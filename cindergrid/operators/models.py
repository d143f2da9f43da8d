"""Model training, evaluation on a time-based holdout set, and persistence."""

import datetime as dt
import math
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, lit, when

from cindergrid.execution import run_concurrently
from cindergrid.sources.scratch import materialize_with_metrics
from cindergrid.sources.sinks import table_writer

HOLDOUT_FRACTION = 0.25

# Fits a model that predicts ``label`` from the given feature columns. The model adds a ``prediction`` column.
FitFunction = Callable[[DataFrame, Sequence[str]], PipelineModel]


def _build_assembler(inputs: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol="features")


def fit_least_squares(
    examples: DataFrame, inputs: Sequence[str], output: str = "prediction"
) -> PipelineModel:
    """Fit an unregularized linear regression with an intercept in a single pass over the examples."""
    # The iteration settings apply only to collinear features, where the direct solver fails.
    regression = LinearRegression(
        solver="normal", maxIter=1000, tol=1e-15, predictionCol=output
    )
    return Pipeline(stages=[_build_assembler(inputs), regression]).fit(examples)


def _build_prediction_transformer(expression: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS prediction FROM __THIS__"
    )


def fit_linear_chance(examples: DataFrame, inputs: Sequence[str]) -> PipelineModel:
    """Fit a linear probability model, clipped to [0, 1], in one pass. Suits probabilities that change gradually."""
    linear_model = fit_least_squares(examples, inputs, output="linear")
    return PipelineModel(
        [
            *linear_model.stages,
            _build_prediction_transformer("least(1D, greatest(0D, linear))"),
        ]
    )


def fit_logistic_chance(examples: DataFrame, inputs: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression, taking one pass per iteration. Suits probabilities that change sharply."""
    model = LogisticRegression(family="binomial").fit(
        _build_assembler(inputs).transform(examples)
    )
    terms = (
        f" + double('{weight}') * {name}"
        for weight, name in zip(model.coefficients.toArray().tolist(), inputs)
    )
    return PipelineModel(
        [
            _build_prediction_transformer(
                f"1 / (1 + exp(-(double('{model.intercept}'){''.join(terms)})))"
            )
        ]
    )


def get_holdout_start_date(dates: Sequence[dt.date]) -> dt.date | None:
    """Return the first of the latest 25% of the dates (rounded up), or None if there are no dates."""
    return sorted(dates)[-math.ceil(len(dates) * HOLDOUT_FRACTION)] if dates else None


def _write_error_metrics(
    predictions: DataFrame, holdout_start: dt.date | None, path: str
) -> None:
    report = predictions.agg(
        lit(holdout_start).cast("date").alias("held_out_from"),
        count("label").alias("n_held_out"),
        avg((col("prediction") - col("label")) ** 2).alias("mean_squared_error"),
    )
    table_writer(report).json(path, ignoreNullFields=False)


def train_and_predict(
    examples: DataFrame, inputs: Sequence[str], fit: FitFunction, path: str
) -> DataFrame:
    """Train on the earlier examples and add a ``prediction`` to the holdout and unlabeled ones.

    Examples have a ``date`` and a ``label``, which is null if unknown. Splitting by date prevents
    future data from leaking into training. The model is saved to ``<path>/model`` and its holdout mean
    squared error to ``<path>/report``. Without training examples, predictions are null.
    """
    is_labeled = col("label").isNotNull()
    examples, metrics = materialize_with_metrics(
        examples,
        "examples",
        dates=collect_set("date"),
        first_labelled=F.min(when(is_labeled, col("date"))),
    )
    holdout_start = get_holdout_start_date(metrics["dates"])
    is_training = is_labeled & (col("date") < holdout_start)
    if not metrics["first_labelled"] or metrics["first_labelled"] >= holdout_start:
        predictions = examples.withColumn("prediction", lit(None).cast("double"))
        _write_error_metrics(predictions, holdout_start, f"{path}/report")
        return predictions
    model = fit(examples.filter(is_training), inputs)
    predictions = model.transform(examples.filter(~is_training))
    run_concurrently(
        examples.sparkSession,
        lambda: model.write().overwrite().save(f"{path}/model"),
        lambda: _write_error_metrics(predictions, holdout_start, f"{path}/report"),
    )
    return predictions
