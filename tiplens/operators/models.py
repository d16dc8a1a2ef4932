"""Learned tip models on Spark ML: feature building, fitting and held-out scores.

Features are built with native column expressions and Spark ML's
``OneHotEncoder``/``VectorAssembler``; models are Spark ML estimators, which
train by aggregating per-partition statistics (a Gram matrix for linear
regression, gradients for logistic regression, split histograms for trees),
so no step gathers trips in one place.  Metrics are Spark aggregations over
the test predictions.

Rows are split into train and test by their position (see
``sampling.split_train_test``), which never looks at any column, so the split
is independent of the label and its test share is exact to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tiplens.functions.stats import minutes_between

# Trips of no time or of so many minutes are flagged: most come from clock errors.
LONG_TRIP_MIN = 180.0

# Rows that a task of a fit holds at most: growing twenty trees takes about 250 bytes a row.
FIT_ROWS = 1_000_000


def trip_features(df: DataFrame, pickup_col: str = "tpep_pickup_datetime",
                  dropoff_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Append plain feature columns computed from a trip row:
    ``f_duration`` (log of 1 + minutes, so that day-long trips do not rule a fit;
    0 for negative or NULL), ``f_odd_duration`` (1 for none or very long, else 0), ``f_hour`` (0-23, 24 for NULL),
    ``f_weekday`` (0 Monday .. 6 Sunday, 7 for NULL), ``f_rate`` (rate code, NULL as 0),
    ``f_pu``/``f_do`` (zone ids, NULL as 0), ``f_payment`` (payment code,
    NULL as 0), ``f_passengers`` (NULL as 0) and ``f_fare_band`` (ten-dollar
    fare band, 0-25)."""
    dur = minutes_between(pickup_col, dropoff_col)
    odd = F.coalesce((dur <= 0) | (dur >= LONG_TRIP_MIN), F.lit(True))
    fare_band = F.floor(F.col("fare_amount") / F.lit(10.0))
    return df.withColumns({
        "f_duration": F.coalesce(F.log1p(F.greatest(dur, F.lit(0.0))), F.lit(0.0)),
        "f_odd_duration": odd.cast("double"),
        "f_hour": F.coalesce(F.hour(pickup_col), F.lit(24)).cast("double"),
        "f_weekday": F.coalesce(F.weekday(pickup_col), F.lit(7)).cast("double"),
        "f_rate": F.coalesce(F.col("ratecodeid"), F.lit(0)).cast("double"),
        "f_pu": F.coalesce(F.col("pulocationid"), F.lit(0)).cast("double"),
        "f_do": F.coalesce(F.col("dolocationid"), F.lit(0)).cast("double"),
        "f_payment": F.coalesce(F.col("payment_type"), F.lit(0)).cast("double"),
        "f_passengers": F.coalesce(F.col("passenger_count"), F.lit(0)).cast("double"),
        "f_fare_band": F.least(F.greatest(fare_band, F.lit(0)), F.lit(25)).cast("double"),
    })


def encoded_features(numeric: Sequence[str], categorical: Sequence[str],
                     output: str = "features") -> list:
    """Pipeline stages: one-hot encode ``categorical`` (unknown values get
    their own slot) and assemble them with ``numeric`` into ``output``."""
    encoded = [f"{c}_vec" for c in categorical]
    stages: list = []
    if categorical:
        stages.append(OneHotEncoder(inputCols=list(categorical), outputCols=encoded, handleInvalid="keep",
                                    dropLast=True))
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol=output, handleInvalid="keep"))
    return stages


def spread_rows(rows: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """``rows``, dealt out evenly over more partitions if one holds more than ``most``."""
    sizes = rows.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"))
    largest, total = sizes.agg(F.max("rows"), F.sum("rows")).first()
    if (largest or 0) <= most:
        return rows
    return rows.repartition(max(-(-total // most), rows.sparkSession.sparkContext.defaultParallelism))


def fit_pipeline(train: DataFrame, stages: list, keep: Sequence[str] | None = None) -> PipelineModel:
    """Fit ``stages`` on ``train``.  Only the ``keep`` columns (the model's
    inputs and label) of the training rows are persisted (memory, spilling to
    disk) for the iterations of the fit, and released afterwards; a lost
    executor's share is recomputed from the scan.  Each pass reads whole
    partitions, so large ones are split first."""
    cached = spread_rows(train if keep is None else train.select(*keep)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=stages).fit(cached)
    finally:
        cached.unpersist()


def regression_scores(predictions: DataFrame, n_train: Column | int, label: str,
                      train_mean: Column | float, prediction: str = "prediction") -> DataFrame:
    """One row: n_train, n_test, rmse of ``prediction`` on the test rows,
    baseline_rmse of always predicting the train mean, and r2 = 1 - rmse² /
    baseline_rmse².

    The baseline's mean squared error is var_pop(label) + (mean(label) -
    train_mean)², so the train mean enters only after the aggregation."""
    err = F.col(prediction) - F.col(label)
    scored = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.var_pop(label).alias("_var"),
        F.avg(label).alias("_mean"),
    )
    base = F.lit(float(train_mean)) if not isinstance(train_mean, Column) else train_mean
    gap = F.col("_mean") - base
    n_train_col = n_train if isinstance(n_train, Column) else F.lit(int(n_train))
    return scored.select(
        n_train_col.cast("bigint").alias("n_train"), "n_test", "rmse",
        F.sqrt(F.col("_var") + gap * gap).alias("baseline_rmse"),
    ).select(
        "n_train", "n_test", "rmse", "baseline_rmse",
        (F.lit(1.0) - F.try_divide(F.col("rmse") * F.col("rmse"),
                                   F.col("baseline_rmse") * F.col("baseline_rmse"))).alias("r2"),
    )


def area_under_roc(predictions: DataFrame, label: str, score: str = "probability") -> float:
    """Exact area under the ROC curve of ``score`` (ties counted half).

    Spark ML's evaluator without down-sampling sorts the distinct scores
    across the cluster and integrates the curve from per-partition running
    counts; it returns NaN when one class is absent."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(predictions))


def positive_probability(probability: str = "probability") -> Column:
    """The model's probability of the positive class, as a double."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(probability))[1]


def feature_importances(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a fitted tree ensemble, largest first."""
    values = model.featureImportances.toArray().tolist()
    return sorted(zip(names, values), key=lambda p: (-p[1], p[0]))
