"""Learned answers to "what drives tips": predict the tip, predict whether a
trip is tipped, predict disputes, and rank the factors behind higher tips.

Each job fits a Spark ML model on every eligible clean yellow trip and
scores it on held-out rows.  Split sizes and quality measures are Spark
aggregations over the test predictions; only the fitted model's small
coefficients or importances, and the area under the ROC curve, pass
through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplens import presets
from tiplens.operators.models import (
    area_under_roc,
    encoded_features,
    feature_importances,
    fit_pipeline,
    positive_probability,
    regression_scores,
    trip_features,
)
from tiplens.operators.sampling import flag_test_rows
from tiplens.plans.common import clean_yellow
from tiplens.sources.workspace import scratch_path

TEST_SHARE = 0.2

# Plain-language names of the model inputs, in the order they are assembled.
FACTOR_COLUMNS = {
    "fare_amount": "fare_amount",
    "trip_distance": "trip_distance",
    "f_duration": "duration_min",
    "f_odd_duration": "odd_duration",
    "f_passengers": "passenger_count",
    "f_hour": "pickup_hour",
    "f_weekday": "pickup_weekday",
    "f_rate": "rate_code",
    "f_pu": "pickup_zone",
    "f_do": "dropoff_zone",
    "f_payment": "payment_type",
}


def _stored_split(trips: DataFrame, columns: list[str], test_share: float) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with only ``columns``, split and written once, so that every later step reads a narrow table."""
    path = scratch_path(trips.sparkSession, "model_rows")
    flag_test_rows(trips, test_share).select(*columns, "is_test").write.parquet(path)
    rows = trips.sparkSession.read.parquet(path)
    return rows.where("not is_test"), rows.where("is_test")


def tip_amount_model(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Linear model of the recorded tip of card trips (fare > 0) from fare,
    distance, duration, passengers, pickup hour and weekday, rate code and
    both zones; one row with the held-out rmse against the train-mean
    baseline and r2.

    The normal-equation solver needs one pass that sums a Gram matrix of a
    few hundred features per partition, however many trips there are.
    """
    eligible = trip_features(clean_yellow(spark, data_dir).where(
        (F.col("payment_type") == presets.CARD_CODE) & (F.col("fare_amount") > 0)))
    numeric = ["fare_amount", "trip_distance", "f_duration", "f_odd_duration", "f_passengers"]
    categorical = ["f_hour", "f_weekday", "f_rate", "f_pu", "f_do"]
    train, test = _stored_split(eligible, numeric + categorical + ["tip_amount"], test_share)
    stages = encoded_features(numeric, categorical)
    stages.append(LinearRegression(featuresCol="features", labelCol="tip_amount", solver="normal",
                                   regParam=1e-3, elasticNetParam=0.0))
    model = fit_pipeline(train, stages)
    n_train, train_mean = train.agg(F.count(F.lit(1)), F.avg("tip_amount")).first()
    return regression_scores(model.transform(test), n_train, "tip_amount", train_mean)


def tipped_trip_classifier(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Logistic model of whether a clean trip records any tip, from payment
    type, fare, distance, duration, passengers, time and zones; one row with
    split sizes, the test positive rate and the test area under the ROC
    curve (ties counted half)."""
    clean = trip_features(clean_yellow(spark, data_dir)).withColumn(
        "label", (F.col("tip_amount") > 0).cast("double"))
    numeric = ["fare_amount", "trip_distance", "f_duration", "f_odd_duration", "f_passengers"]
    categorical = ["f_payment", "f_hour", "f_weekday", "f_rate", "f_pu", "f_do"]
    train, test = _stored_split(clean, [*numeric, *categorical, "label"], test_share)
    stages = encoded_features(numeric, categorical)
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4))
    model = fit_pipeline(train, stages)
    scored = model.transform(test).withColumn("score", positive_probability())
    auc = area_under_roc(scored, "label", "score")
    n_train = train.count()
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("positive_rate")).select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "positive_rate", F.lit(auc).alias("auc"))


def dispute_risk_model(spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Logistic model of which clean trips end in a payment dispute, with
    the ten-dollar fare band as a category so mid-priced bands can carry
    their own risk.

    One row per fare band of the test trips: test_trips, disputes,
    observed_rate, predicted_rate (mean model probability), and the model's
    test area under the ROC curve (the same in every row).  Bands where the
    predicted rate tracks a high observed rate are where disputes
    concentrate.
    """
    clean = trip_features(clean_yellow(spark, data_dir)).withColumn(
        "label", (F.coalesce(F.col("payment_type") == presets.DISPUTE_CODE, F.lit(False))).cast("double"))
    numeric = ["trip_distance", "f_duration", "f_odd_duration", "f_passengers"]
    categorical = ["f_fare_band", "f_hour", "f_weekday", "f_rate"]
    train, test = _stored_split(clean, [*numeric, *categorical, "label"], test_share)
    stages = encoded_features(numeric, categorical)
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3))
    model = fit_pipeline(train, stages)
    scored = model.transform(test).withColumn("score", positive_probability())
    auc = area_under_roc(scored, "label", "score")
    return scored.groupBy((F.col("f_fare_band") * F.lit(10.0)).alias("fare_band_start")).agg(
        F.count(F.lit(1)).alias("test_trips"),
        F.sum("label").cast("bigint").alias("disputes"),
        F.avg("label").alias("observed_rate"),
        F.avg("score").alias("predicted_rate"),
    ).withColumn("auc", F.lit(auc))


def tip_factor_importance(spark: SparkSession, data_dir: str, num_trees: int = 20,
                          max_depth: int = 6, seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Rank the factors behind higher tips by their importance in a random
    forest of tip_amount over all clean trips.

    Cash tips are not recorded, so the payment type ranks high partly because
    it tells which tips are known at all.

    Trees are grown from split histograms aggregated per partition, so the
    fit reads every clean trip without collecting any.  Importances sum to
    1; one row per factor: rank, factor, importance.
    """
    clean = trip_features(clean_yellow(spark, data_dir))
    inputs = list(FACTOR_COLUMNS)
    stages = encoded_features(inputs, [])
    stages.append(RandomForestRegressor(featuresCol="features", labelCol="tip_amount", numTrees=num_trees,
                                        maxDepth=max_depth, seed=seed, subsamplingRate=1.0))
    forest = fit_pipeline(clean, stages, keep=inputs + ["tip_amount"]).stages[-1]
    ranked = feature_importances(forest, [FACTOR_COLUMNS[c] for c in inputs])
    rows = [(i + 1, name, float(value)) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, factor string, importance double")
