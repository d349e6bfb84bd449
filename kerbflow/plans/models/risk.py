"""Predicts next-hour alerts and next-day police interventions.

Both models are logistic regressions regularised towards a heuristic prior. To avoid data leakage,
features use only information available before the predicted outcome, in both training and
scoring.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow import presets
from kerbflow.functions.congestion import is_below_alert_speed
from kerbflow.functions.times import is_weekend, midnight, minutes, window_start
from kerbflow.plans.reports.building import REPORT_KEY, get_latest_reports
from kerbflow.rules import DEFAULT_RULES, PLAUSIBLE_SPEED, Rules
from kerbflow.session import materialize
from kerbflow.sources.inputs import read_input

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100
# Alert prior: the hourly minimum speed that gives even odds, and the base rate of alert hours.
_EVEN_ODDS_SPEED = 12
_BASELINE_ALERT_RATE = 0.05
# log1p of the alert count on a typical sensor day.
_BASELINE_LOG_ALERTS = 1.5


def _build_prior_examples(
    spark: SparkSession, expected: Sequence[float], trust: float
) -> DataFrame:
    """Build weighted pseudo-observations at +/-1 on each feature that ``expected`` fits exactly."""
    rows = []
    for i, coefficient in enumerate(expected):
        for step in (-1.0, 1.0):
            features = F.lit([step if j == i else 0.0 for j in range(len(expected))])
            probability = 1 / (1 + math.exp(-step * coefficient))
            rows.append(F.struct(features, F.lit(1.0), F.lit(trust * probability)))
            rows.append(
                F.struct(features, F.lit(0.0), F.lit(trust * (1 - probability)))
            )
    prior = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return prior.toDF("features", "label", "weight")


def fit_risk_model(
    training: DataFrame, label_col: str, expected: Sequence[float], trust: float = 25
) -> Column:
    """Fit the boolean ``label_col`` on the ``features`` array and return a probability expression.

    ``expected`` holds the prior coefficients, with an intercept of 0. The prior enters the fit as
    pseudo-observations of weight ``trust`` on either side of each feature, so the model stays close
    to it when there is little or no training data.
    """
    examples = _build_prior_examples(training.sparkSession, expected, trust).union(
        training.select("features", F.col(label_col).cast("double"), F.lit(1.0))
    )
    estimator = LogisticRegression(
        weightCol="weight", maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the model of %s has not converged in %d steps", label_col, _MAX_ITERATIONS
        )
    terms = (
        float(weight) * F.get("features", i)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _preceding_rows_window(order_col: str, *partition_cols: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _smoothed_running_mean(
    value: Column, window: WindowSpec, prior: Column | float, weight: int
) -> Column:
    """Average ``value`` over ``window``, adding ``weight`` pseudo-observations of ``prior``."""
    total = F.coalesce(F.sum(value.cast("double")).over(window), F.lit(0.0))
    return (total + weight * prior) / (F.count("*").over(window) + weight)


def _log_odds(rate: Column, base_rate: float = 0.5) -> Column:
    return F.log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))


def _log_speed(speed_col: str) -> Column:
    min_speed, max_speed = PLAUSIBLE_SPEED
    clamped_speed = F.least(F.greatest(speed_col, F.lit(min_speed)), F.lit(max_speed))
    return F.log(5 + clamped_speed) - math.log(5 + _EVEN_ODDS_SPEED)


def _to_feature_array(*features: Column) -> Column:
    return F.array(*[feature.cast("double") for feature in features]).alias("features")


def predict_alerts(
    readings: DataFrame,
    alerts: DataFrame,
    first_day: date,
    days: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the next-hour alert risk for each sensor hour in ``days`` days from ``first_day``.

    Features include the hour's speed range and end-of-hour speeds, and the sensor's historical
    alert rate, overall and by hour of day. The model is trained on data before ``first_day``. The
    last hour is excluded, since its label falls outside the period.
    """
    speed = F.col("avg_speed").cast("double")
    hourly_speeds = readings.groupBy(
        "sensor_id", window_start("event_time", 60).alias("hour_start")
    ).agg(
        F.min("avg_speed").alias("lowest_speed"),
        F.max(speed).alias("highest_speed"),
        F.min(F.when(F.minute("event_time") >= 45, speed)).alias("closing_speed"),
        F.min(F.when(F.minute("event_time") >= 55, speed)).alias("final_speed"),
    )
    hour_before_alert = (window_start("alert_time", 60) - minutes(60)).alias(
        "hour_start"
    )
    positives = alerts.select("sensor_id", hour_before_alert).distinct()
    label = F.col("alerted_next_hour")
    sensor_window = _preceding_rows_window("hour_start", "sensor_id")
    hour_of_day_window = _preceding_rows_window(
        "hour_start", "sensor_id", F.hour("hour_start")
    )
    start = midnight(first_day)
    end = midnight(first_day) + minutes(days * 24 * 60)
    examples = materialize(
        hourly_speeds.filter(F.col("hour_start") < end - minutes(60))
        .join(
            positives.withColumn("alerted_next_hour", F.lit(True)),
            positives.columns,
            "left",
        )
        .fillna(False)
        .withColumn("closing_speed", F.coalesce("closing_speed", "highest_speed"))
        .withColumn(
            "sensor_rate",
            _smoothed_running_mean(label, sensor_window, _BASELINE_ALERT_RATE, 24),
        )
        .withColumn(
            "hour_rate",
            _smoothed_running_mean(label, hour_of_day_window, F.col("sensor_rate"), 6),
        )
        .select(
            "sensor_id",
            "hour_start",
            "lowest_speed",
            label,
            _to_feature_array(
                _log_speed("lowest_speed"),
                _log_speed("highest_speed"),
                _log_speed("closing_speed"),
                F.coalesce(
                    is_below_alert_speed(F.col("final_speed"), rules), F.lit(False)
                ),
                _log_odds(F.col("sensor_rate"), _BASELINE_ALERT_RATE),
                _log_odds(F.col("hour_rate"), _BASELINE_ALERT_RATE),
                is_weekend("hour_start"),
            ),
        ),
        "alert-risk",
    )
    training = examples.filter(F.col("hour_start") < start - minutes(60))
    scoring_set = examples.filter(F.col("hour_start") >= start)
    risk = fit_risk_model(
        training, "alerted_next_hour", expected=(-4, 0, 0, 0, 0, 0, 0)
    )
    return scoring_set.withColumn("risk", risk).drop("features")


def predict_interventions(reports: DataFrame, first_day: date) -> DataFrame:
    """Predict the risk of a police intervention for each report row from ``first_day`` onwards.

    Features are the day type and the sensor's past interventions and alert counts. The risk blends
    the sensor's intervention rate in the training data with the model's prediction, using the
    weight that minimises squared error on the training days.
    """
    label = F.col("intervention_needed")
    weekend = is_weekend("report_date")
    log_alerts = F.log1p(F.greatest("alert_count_day", F.lit(0))) - _BASELINE_LOG_ALERTS
    sensor_window = _preceding_rows_window("report_date", "sensor_id")
    day_type_window = _preceding_rows_window("report_date", "sensor_id", weekend)
    is_training = F.col("report_date") < first_day
    examples = materialize(
        get_latest_reports(reports)
        .withColumn("sensor_rate", _smoothed_running_mean(label, sensor_window, 0.5, 2))
        .select(
            *REPORT_KEY,
            label,
            F.avg(F.when(is_training, label.cast("double")))
            .over(sensor_window)
            .alias("share"),
            _to_feature_array(
                _log_odds(
                    _smoothed_running_mean(
                        label, day_type_window, F.col("sensor_rate"), 8
                    )
                ),
                _smoothed_running_mean(log_alerts, sensor_window, 0.0, 3),
                weekend,
            ),
        ),
        "intervention-risk",
    )
    training = examples.filter(is_training)
    base_rate = F.col("share")
    model_risk = fit_risk_model(
        training, "intervention_needed", expected=(1, 0, 0), trust=1
    )
    residual = label.cast("double") - base_rate
    correction = model_risk - base_rate
    global_rate, blend_weight = training.agg(
        F.coalesce(F.avg(label.cast("double")), F.lit(0.5)),
        F.zeroifnull(
            F.try_divide(F.sum(residual * correction), F.sum(correction * correction))
        ),
    ).first()
    baseline_risk = F.coalesce(base_rate, F.lit(global_rate))
    risk = baseline_risk + min(max(blend_weight, 0.0), 1.0) * (
        model_risk - baseline_risk
    )
    return (
        examples.filter(~is_training).withColumn("risk", risk).drop("share", "features")
    )


def next_hour_alert_risk(
    spark: SparkSession, data_dir: str, first_day: date = presets.ALERT_RISK_FROM
) -> DataFrame:
    """Predict each junction's next-hour critical alert risk, alongside the actual outcome."""
    readings = read_input(spark, data_dir, "traffic_raw")
    return predict_alerts(
        readings, read_input(spark, data_dir, "critical_traffic"), first_day
    )


def next_day_intervention_risk(
    spark: SparkSession, data_dir: str, first_day: date = presets.INTERVENTION_RISK_FROM
) -> DataFrame:
    """Predict each junction's daily police intervention risk from earlier reports."""
    return predict_interventions(
        read_input(spark, data_dir, "nightly_report"), first_day
    )
