"""Daily forecasts for many series at once, as the mean of two models.

The first is a per-series ordinary least squares (OLS) trend, which gives bulk orders full weight. The second is a
robust trend, which downweights days with large OLS residuals, multiplied by weekday and month factors. Individual
series are too noisy to estimate seasonality from, so the factors are pooled across all series, and each is shrunk
towards 1 according to its uncertainty.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    month,
    unix_date,
    var_samp,
    weekday,
    when,
)

from stockloom.functions.numbers import ratio
from stockloom.sources.scratch import materialize

# A day gets half weight when its absolute residual is this multiple of the series' mean absolute residual.
HALF_WEIGHT_RESIDUAL_RATIO = 8

# Maps each seasonal cycle to the SQL expression that distinguishes occurrences of the same season.
SEASONS = {"weekday": "day", "month": "year(day)"}


def forecast_days(series: DataFrame, key: str, scenario: str) -> DataFrame:
    """Add a non-negative ``forecast`` to the rows of ``series`` that are not ``is_history``.

    ``series`` has one row per ``key`` and ``day``, with the observed ``value``. Each ``scenario``, such as
    a backtest, is fitted on its own history rows only. Only the forecast rows are returned.
    """
    window = Window.partitionBy(scenario, key)
    abs_error = when(col("is_history"), F.abs(col("value") - col("plain_line")))
    scaled_error = coalesce(
        ratio(abs_error, HALF_WEIGHT_RESIDUAL_RATIO * avg(abs_error).over(window)),
        lit(0.0),
    )
    fitted = materialize(
        series.withColumn("weight", col("is_history").cast("double"))
        .withColumn("plain_line", _fit_weighted_trend(window))
        .withColumn("weight", col("weight") / (1 + scaled_error**2))
        .withColumns(
            {
                "trend": _fit_weighted_trend(window),
                "weekday": weekday("day"),
                "month": month("day"),
            }
        )
    )
    actual, pred = (F.sum(col("weight") * col(name)) for name in ("value", "trend"))
    pooled = (
        fitted.where("is_history")
        .groupBy(scenario, "day", *SEASONS)
        .agg(actual.alias("seen"), pred.alias("due"))
    )

    future = fitted.where(~col("is_history"))
    seasonal = col("trend")
    for season in SEASONS:
        future = future.join(
            _estimate_seasonal_factors(pooled, scenario, season),
            [scenario, season],
            "left",
        )
        seasonal *= coalesce(f"{season}_factor", lit(1.0))
    return future.select(
        *series.columns,
        F.round((col("plain_line") + seasonal) / 2, 6).alias("forecast"),
    )


def _fit_weighted_trend(window: WindowSpec) -> Column:
    """Return the series' least-squares trend weighted by ``weight``, evaluated on each row's day and floored at 0."""

    def mean(column: Column) -> Column:
        return ratio(
            F.sum(col("weight") * column).over(window), F.sum("weight").over(window)
        )

    time = unix_date("day").cast("double")
    value = col("value")
    slope = ratio(
        mean(time * value) - mean(time) * mean(value),
        mean(time * time) - mean(time) ** 2,
    )
    return greatest(mean(value) + slope * (time - mean(time)), lit(0.0))


def _estimate_seasonal_factors(
    pooled: DataFrame, scenario: str, season: str
) -> DataFrame:
    """Estimate each weekday's or month's factor relative to the trend, shrunk by the share attributable to noise.

    Noise is estimated from the variance across a season's occurrences, so a season observed only once has no effect.
    The effect is relative to the mean of predicted and actual values: close to a log ratio, but finite if either is 0.
    """
    residual = col("seen") - col("due")
    level = (F.abs("seen") + F.abs("due")) / 2
    noise_share = ratio(var_samp(residual) / count("*"), avg(residual) ** 2)
    factor = exp(ratio(avg(residual), avg(level)) * greatest(1 - noise_share, lit(0.0)))
    occurrences = pooled.groupBy(scenario, season, expr(SEASONS[season])).agg(
        avg("seen").alias("seen"), avg("due").alias("due")
    )
    return occurrences.groupBy(scenario, season).agg(factor.alias(f"{season}_factor"))
