"""Forecast a symbol's next 10-minute window from the indicators of the preceding one.

A *sample* is a symbol and window that also has bars in the following window. Models are trained on
samples that end before a cutoff, then saved, reloaded and used to score the remaining samples.
"""

import uuid
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import timestamp_ntz_lit, utc_now
from quotemill.functions.indicators import gain, loss, mean_close, profit, rsi
from quotemill.operators.sequences import cumulative_frame
from quotemill.operators.windows import TEN_MINUTES, WINDOW, totals, with_next_window
from quotemill.sources.bars import read_final_bars
from quotemill.storage import materialize, resolve_output_folder

TRAIN_BEFORE = datetime(2024, 3, 11)

# Scale for the tanh applied to relative price moves, which limits the influence of bad prices.
TYPICAL_MOVE = 0.002
# Predicted probabilities are clamped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-4
# Log of the maximum possible window volume: ten bars with twelve-digit volumes.
MAX_LOG_VOLUME = 30.0


def next_window_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each symbol's probability of profit in the next 10 minutes and the actual outcome."""
    models_dir = resolve_output_folder(spark, "direction-models", output_dir)
    return forecast_direction(
        build_window_samples(read_final_bars(spark, data_dir)), models_dir
    )


def forecast_direction(
    samples: DataFrame, models_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict direction with logistic regression; default to 0.5 if training lacks either class."""
    train_df, test_df = _train_test_split(
        samples,
        train_before,
        label=F.col("went_up"),
        features=[
            F.col("profit_sign") > 0,
            F.col("profit_sign") < 0,
            F.tanh(F.col("profit") / F.col("sma") / TYPICAL_MOVE),
            F.tanh((F.col("last_close") / F.col("sma") - 1) / TYPICAL_MOVE),
            F.col("rsi") / 100,
            F.log1p("total_volume"),
        ],
    )
    probability = F.lit(0.5)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        test_df = _save_and_reload_model(model, models_dir).transform(test_df)
        probability = _clamp(
            vector_to_array(F.col("probability"))[1],
            MIN_PROBABILITY,
            1 - MIN_PROBABILITY,
        )
    return test_df.select(
        "symbol", "window_end", "went_up", probability.alias("up_probability")
    )


def next_window_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each symbol's volume in the next 10 minutes, to anticipate the stock to buy."""
    models_dir = resolve_output_folder(spark, "volume-models", output_dir)
    return forecast_volume(
        build_window_samples(read_final_bars(spark, data_dir)), models_dir
    )


def forecast_volume(
    samples: DataFrame, models_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict volume with log-linear regression; use the current volume if no training data."""
    train_df, test_df = _train_test_split(
        samples,
        train_before,
        label=F.log1p("next_volume"),
        features=[
            F.log1p("total_volume"),
            F.log("bar_count"),
            F.col("log_bar_volume"),
            F.col("usual_log_bar_volume"),
            F.col("last_minute"),
        ],
    )
    predicted_volume = F.col("total_volume").cast("double")
    if not train_df.isEmpty():
        # Regularization is only needed to keep the solver stable when features are collinear.
        model = LinearRegression(regParam=1e-6, solver="normal").fit(train_df)
        test_df = _save_and_reload_model(model, models_dir).transform(test_df)
        predicted_volume = F.expm1(_clamp(F.col("prediction"), 0.0, MAX_LOG_VOLUME))
    return test_df.select(
        "symbol",
        "window_end",
        "total_volume",
        "next_volume",
        predicted_volume.alias("predicted_volume"),
    )


def build_window_samples(bars: DataFrame) -> DataFrame:
    """Build features and labels from final bars.

    Only the labels, ``went_up`` and ``next_volume``, use data from after ``window_end``.
    """
    bar_window = Window.partitionBy("symbol", *WINDOW).orderBy("ts")
    expanding_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy("window_end")
    )
    window_features = (
        TEN_MINUTES.assign(bars, "ts")
        .withColumn("change", F.col("close") - F.lag("close").over(bar_window))
        .groupBy("symbol", *WINDOW)
        .agg(
            *totals(),
            F.sum(gain(F.col("change"))).alias("gains"),
            F.sum(loss(F.col("change"))).alias("losses"),
            F.max_by("close", "ts").alias("last_close"),
            F.avg(F.log1p("volume")).alias("log_bar_volume"),
            (F.minute(F.max("ts")) % TEN_MINUTES.length).alias("last_minute"),
        )
        .select(
            "symbol",
            *WINDOW,
            mean_close().value().alias("sma"),
            profit().value().alias("profit"),
            profit().sign().alias("profit_sign"),
            rsi().value().alias("rsi"),
            "total_volume",
            "bar_count",
            "last_close",
            "last_minute",
            "log_bar_volume",
        )
        .withColumn(
            "usual_log_bar_volume", F.avg("log_bar_volume").over(expanding_window)
        )
    )
    return materialize(
        with_next_window(window_features, ["profit_sign", "total_volume"])
        .withColumnRenamed("next_total_volume", "next_volume")
        .withColumn("went_up", F.col("next_profit_sign") > 0)
        .filter("next_volume IS NOT NULL")
        .drop("next_profit_sign")
    )


def _train_test_split(
    samples: DataFrame, train_before: datetime, label: Column, features: list[Column]
) -> tuple[DataFrame, DataFrame]:
    feature_vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    )
    dataset = samples.withColumns(
        {"features": feature_vector, "label": label.cast("double")}
    )
    is_train = F.col("window_end") < timestamp_ntz_lit(train_before)
    return dataset.filter(is_train), dataset.filter(~is_train)


def _save_and_reload_model(model: Model, models_dir: str) -> Model:
    """Save the model as a new version, keeping earlier versions, and reload it."""
    path = f"{models_dir}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model.save(path)
    return type(model).load(path)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
