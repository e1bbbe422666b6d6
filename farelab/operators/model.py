"""Fare model: feature table, reproducible split, encoding, random forest,
scoring, metrics, drift, and booking-history features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.calendar import hour_slot, utc_date, utc_hour
from farelab.functions.text import capitalize_words, strip
from farelab.sources.tables import with_scalars

FARE_CATEGORICAL = ("airline", "source_city", "destination_city", "departure_time", "total_stops")
FARE_NUMERIC = ("duration", "days_to_departure", "travel_month", "travel_day_of_week")
BOOKING_CATEGORICAL = ("airline", "source_city", "destination_city", "booking_slot")
BOOKING_NUMERIC = ("stops", "booking_hour", "lead_days", "duration_minutes", "journey_day", "journey_month")

# Random-forest settings of the fare model. maxMemoryInMB is the budget for
# split statistics per pass over the data: more nodes split per pass, fewer
# passes, same trees.
FOREST = {"numTrees": 80, "maxDepth": 8, "seed": 42, "maxMemoryInMB": 1024}
# More rows than FEW_ROWS are dealt over all cores, at most ROWS_PER_TASK to a task. While a forest is
# fitted, a row takes about 800 bytes in memory.
FEW_ROWS = 100_000
ROWS_PER_TASK = 250_000
SPLIT_SEED = 42
TEST_FRACTION = 0.2
_HASH_BUCKETS = 1_000_000


def fare_features(silver: DataFrame, keep_event_date: bool = False) -> DataFrame:
    """Model features of silver events whose travel date has not passed.

    ``days_to_departure`` is the travel date minus the UTC event date; rows
    where it is NULL or negative are left out.
    """
    event_date = utc_date(F.col("event_time"))
    days = F.datediff(F.col("travel_date"), event_date)
    rows = silver.withColumns({"_days": days, "_event_date": event_date}).filter(
        F.col("_days").isNotNull() & (F.col("_days") >= 0)
    )
    cols = [
        F.col("airline"), F.col("source_city"), F.col("destination_city"),
        F.col("departure_time"), F.col("total_stops"), F.col("duration"),
        F.col("_days").cast("int").alias("days_to_departure"),
        F.month("travel_date").alias("travel_month"),
        F.dayofweek("travel_date").alias("travel_day_of_week"),
        F.col("price"),
    ]
    if keep_event_date:
        cols.append(F.col("_event_date").alias("event_date"))
    return rows.select(*cols)


def travel_features(travel_date: Column, seen_on: Column) -> dict[str, Column]:
    """The features that a fare model takes from a travel date and the day on which the fare is seen."""
    return {
        "days_to_departure": F.datediff(travel_date, seen_on),
        "travel_month": F.month(travel_date),
        "travel_day_of_week": F.dayofweek(travel_date),
    }


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows without NULL or NaN in ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def split_label(columns: Sequence[str], seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION):
    """'test' with probability ``test_fraction``, else 'train'.

    The draw is a hash of the row's values and the seed, so equal rows share
    a split and the result does not depend on partitioning.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(_HASH_BUCKETS)) / F.lit(
        float(_HASH_BUCKETS)
    )
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row."""
    return df.withColumn("split", split_label(df.columns, seed, test_fraction))


def category_indexes(df: DataFrame, categorical: Sequence[str] = FARE_CATEGORICAL) -> DataFrame:
    """Index per category value: by falling frequency, ties by value.

    Matches the order ``StringIndexer(stringOrderType="frequencyDesc")`` uses.
    The unpivot and count aggregate map-side; only distinct values reach the
    per-feature window.
    """
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical])
        )
    ).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def regression_pipeline(
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str = "price",
    forest: dict | None = None,
) -> Pipeline:
    """Index and one-hot encode categories, assemble with numerics, fit a forest.

    The indexer gives unseen categories the index after the known ones, and
    the encoder drops that last slot, so they encode as all zeros instead of
    failing; every known category keeps its own slot.
    """
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    params = dict(FOREST if forest is None else forest)
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical), outputCols=idx,
                handleInvalid="keep", stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
            VectorAssembler(inputCols=ohe + list(numeric), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="predicted_price", **params),
        ]
    )


def spread_rows(stored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deal the rows of a stored table over tasks of bounded size, whatever files they lie in.

    Stored features are so small that one task would read millions of rows, while walking the trees is
    what takes time. Rows with like features follow each other, so they meet the same nodes, which are
    then still in the processor's cache. Few rows stay as they are.
    """
    rows = stored.count()
    if rows <= FEW_ROWS:
        return stored
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(cores * math.ceil(rows / (cores * ROWS_PER_TASK))).sortWithinPartitions(*features)


def fit_regression(stored: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> PipelineModel:
    """Fit ``regression_pipeline`` on all rows of a stored table."""
    *encoders, forest = regression_pipeline(categorical, numeric).getStages()
    encoding = Pipeline(stages=encoders).fit(stored)
    fitted = forest.fit(encoding.transform(spread_rows(stored, [*categorical, *numeric])))
    return PipelineModel([*encoding.stages, fitted])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``predicted_price`` (vector columns dropped)."""
    return model.transform(df).select(*df.columns, "predicted_price")


def regression_metrics(
    scored: DataFrame, label: str = "price", prediction: str = "predicted_price", by: Sequence[str] = ()
) -> DataFrame:
    """RMSE and R2 in one aggregation pass: one row, or one for each value of ``by``.

    R2 is null where all labels are equal.
    """
    err = F.col(prediction) - F.col(label)
    agg = scored.groupBy(*by).agg(
        F.avg(err * err).alias("_mse"),
        F.var_pop(label).alias("_var"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        *by,
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
    )


def prediction_sample(predictions: DataFrame) -> DataFrame:
    """Actual against predicted mean fare per airline over scored rows."""
    return predictions.groupBy("airline").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("price").alias("avg_price"),
        F.avg("predicted_price").alias("avg_predicted_price"),
    )


def booking_features(bookings: DataFrame) -> DataFrame:
    """Booking-time features: UTC hour and slot, lead days, journey day and month."""
    hour = utc_hour(F.col("booked_at"))
    return bookings.select(
        "airline", "source_city", "destination_city", "stops",
        hour.alias("booking_hour"),
        hour_slot(hour).alias("booking_slot"),
        F.datediff(F.col("journey_date"), utc_date(F.col("booked_at"))).alias("lead_days"),
        F.dayofmonth("journey_date").alias("journey_day"),
        F.month("journey_date").alias("journey_month"),
        "duration_minutes", "price",
    )


def booking_lead_curve(bookings: DataFrame) -> DataFrame:
    """Booking fare statistics per route and lead time in days."""
    src = capitalize_words(strip(F.col("source_city")))
    dst = capitalize_words(strip(F.col("destination_city")))
    rows = bookings.select(
        F.concat(src, F.lit("-"), dst).alias("route"),
        F.datediff(F.col("journey_date"), utc_date(F.col("booked_at"))).alias("lead_days"),
        "price",
    ).filter(
        F.col("price").isNotNull()
        & F.col("lead_days").isNotNull()
        & (F.col("lead_days") >= 0)
        & F.col("route").isNotNull()
    )
    return rows.groupBy("route", "lead_days").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _edge_bin(value, edges):
    """Index of the bin of ``value`` among sorted ``edges``, as text."""
    return F.size(F.filter(edges, lambda e: value.cast("double") > e)).cast("string")


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    bins: int = 10,
    epsilon: float = 1e-4,
) -> DataFrame:
    """Population stability index per feature.

    Numeric features are cut at the baseline's approximate deciles (one
    aggregation), categorical features bin by value. PSI sums
    (cur - base) * ln(cur / base) over bins, with shares floored at
    ``epsilon`` so an empty bin stays finite.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = baseline.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, 10_000).alias(c) for c in numeric]
    )

    def binned(df: DataFrame, period: str) -> DataFrame:
        j = with_scalars(df, edges.select(*[F.col(c).alias(f"_e_{c}") for c in numeric]))
        parts = [
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("bin")) for c in categorical
        ] + [
            F.struct(F.lit(c).alias("feature"), _edge_bin(F.col(c), F.col(f"_e_{c}")).alias("bin"))
            for c in numeric
        ]
        return (
            j.select(F.inline(F.array(*parts)))
            .groupBy("feature", "bin")
            .agg(F.count(F.lit(1)).alias(period))
        )

    b = binned(baseline, "base_n")
    c = binned(current, "cur_n")
    both = b.join(c, ["feature", "bin"], "full_outer").fillna(0, ["base_n", "cur_n"])
    w = Window.partitionBy("feature")
    shares = both.withColumns(
        {
            "_b": F.greatest(F.col("base_n") / F.sum("base_n").over(w), F.lit(epsilon)),
            "_c": F.greatest(F.col("cur_n") / F.sum("cur_n").over(w), F.lit(epsilon)),
        }
    )
    return shares.groupBy("feature").agg(
        F.sum((F.col("_c") - F.col("_b")) * F.log(F.col("_c") / F.col("_b"))).alias("psi"),
        F.count(F.lit(1)).alias("bins"),
    )

