"""Intermittent demand forecasts, with prediction intervals calibrated on rolling backtests.

Uses the model of Teunter, Syntetos and Babai (2011): demand probability is smoothed every day, and demand size only on
days with a sale. Days without a sale only decay the probability, so they are skipped, and the cost of a series scales
with its number of sales rather than its length. Both averages start at zero and are bias-corrected by dividing by
their accumulated weight.

No forecast uses data from after its origin. Its smoothing parameter and intervals are fitted on earlier origins,
whose actuals were all known by then.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from stockloom.sources.scratch import materialize

# Candidate daily alphas for demand probability (the best is selected per origin), and the per-sale alpha for size.
PROBABILITY_ALPHAS = (0.001, 0.01, 0.05)
SIZE_ALPHA = 0.01

# Number of earlier origins used as training data for each origin.
TRAINING_WINDOWS = 6

# Errors are standardized, binned at this many steps per standard deviation, and pooled across similar-sized forecasts.
ERROR_STEPS = 20
BANDS_PER_DOUBLING = 2

# A band's bounds are shrunk towards a prior of this many standard deviations, weighted as this many backtests.
PRIOR_DEVIATIONS = 2.0
PRIOR_WEIGHT = 40


def forecast_intermittent(
    demand: DataFrame,
    keys: Sequence[str],
    first_day: int,
    last_day: int,
    horizon: int = 30,
    backtests: int = 3,
    coverage: float = 0.9,
) -> DataFrame:
    """Return each series' demand ``forecast`` for the ``horizon`` days after each ``origin``.

    ``demand`` has one row per series and day, with the ``keys``, a ``day`` number and positive ``units``. The origins
    are ``last_day`` and the ``backtests`` whole horizons before it, for which ``actual`` is populated. A series is
    included from its first sale onwards. The prediction interval, ``lower`` to ``upper``, targets ``coverage``.
    Because actuals are integers and mostly zero, coverage is higher for slow-moving items.
    """
    if horizon < 1 or backtests < 0 or not 0 < coverage < 1:
        raise ValueError(
            "The horizon must be positive, the backtests not negative, and the coverage a fraction."
        )
    fits = materialize(
        _compute_rolling_forecasts(
            demand, keys, first_day, last_day, horizon, backtests + TRAINING_WINDOWS
        )
    )
    lag = col("back")
    target_lags = sequence(
        greatest(lag - TRAINING_WINDOWS, lit(0)), least(lag - 1, lit(backtests))
    )
    train_df = fits.where(lag > 0).withColumn("learner", explode(target_lags))
    best_alpha_indices = lit(_select_best_alphas(train_df, backtests))

    def with_forecast(df: DataFrame, lag_col: str) -> DataFrame:
        forecast = col("forecasts")[best_alpha_indices[col(lag_col)]]
        # The forecast decays towards 0 without sales, so floor the scale at the rate of one sale in the whole history.
        scale = greatest(forecast, horizon / (col("origin") - first_day + 1))
        band = floor(log2(scale) * BANDS_PER_DOUBLING)
        return df.withColumns(
            {"forecast": forecast, "deviation": sqrt(scale * col("size")), "band": band}
        )

    # Safe to broadcast: there is one row per origin and band, and doubles span only a few thousand bands.
    bounds = _estimate_error_bounds(
        with_forecast(train_df, "learner"), coverage
    ).withColumnRenamed("learner", "back")
    results = with_forecast(fits.where(lag <= backtests), "back").join(
        broadcast(bounds), ["back", "band"], "left"
    )

    def bound(name: str, prior: float) -> Column:
        shrunk = (col(name) * col("errors") + prior * PRIOR_WEIGHT) / (
            col("errors") + PRIOR_WEIGHT
        )
        return greatest(
            col("forecast") + coalesce(shrunk, lit(prior)) * col("deviation"), lit(0.0)
        )

    interval = bound("lower", -PRIOR_DEVIATIONS).alias("lower"), bound(
        "upper", PRIOR_DEVIATIONS
    ).alias("upper")
    return results.select("origin", *keys, "actual", "forecast", *interval)


def _compute_rolling_forecasts(
    demand: DataFrame,
    keys: Sequence[str],
    first_day: int,
    last_day: int,
    horizon: int,
    max_lag: int,
) -> DataFrame:
    """Compute ``forecasts`` (one per alpha) and the ``actual`` per series and origin, lagged by ``back`` horizons."""
    alphas = {f"chance_{i}": alpha for i, alpha in enumerate(PROBABILITY_ALPHAS)}
    origin = col("origin")

    def apply_decay(state: Column, field: str, day: Column) -> Column:
        return state[field] * F.pow(1 - alphas[field], day - state["day"])

    def update_state(state: Column, sale: Column) -> Column:
        return struct(
            sale["day"].cast("double").alias("day"),
            (state["size"] + SIZE_ALPHA * (sale["units"] - state["size"])).alias(
                "size"
            ),
            (state["weight"] + SIZE_ALPHA * (1 - state["weight"])).alias("weight"),
            *[
                (apply_decay(state, name, sale["day"]) + alpha).alias(name)
                for name, alpha in alphas.items()
            ],
        )

    # The collected list is bounded: a series has at most one sale per calendar day.
    series = demand.groupBy(*keys).agg(
        sort_array(collect_list(struct("day", "units"))).alias("sales")
    )
    init = struct(
        lit(float(first_day)).alias("day"),
        *[lit(0.0).alias(n) for n in ("size", "weight", *alphas)],
    )
    horizon_sales = F.filter(
        "sales", lambda sale: (sale["day"] > origin) & (sale["day"] <= origin + horizon)
    )
    states = (
        series.withColumn("back", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("origin", last_day - col("back") * horizon)
        .where(col("sales")[0]["day"] <= origin)
        .withColumn(
            "state",
            aggregate(
                F.filter("sales", lambda sale: sale["day"] <= origin),
                init,
                update_state,
            ),
        )
    )
    state = col("state")
    days = origin - first_day + 1
    size = state["size"] / state["weight"]
    rates = [
        apply_decay(state, name, origin) / (1 - F.pow(1 - alpha, days))
        for name, alpha in alphas.items()
    ]
    actual = aggregate(
        horizon_sales, lit(0).cast("long"), lambda total, sale: total + sale["units"]
    )
    return states.select(
        *[*keys, "back", "origin", size.alias("size")],
        array(*[horizon * rate * size for rate in rates]).alias("forecasts"),
        when(col("back") > 0, actual).alias("actual"),
    )


def _select_best_alphas(train_df: DataFrame, backtests: int) -> list[int]:
    """Return each origin's best alpha index by squared error, scaled so that high-volume series do not dominate."""
    error = F.pow(col("col") - col("actual"), 2) / (col("forecasts")[0] + 1)
    candidates = train_df.select("*", posexplode("forecasts"))
    scores = defaultdict(list)
    for lag, alpha_idx, total in (
        candidates.groupBy("learner", "pos").agg(F.sum(error)).collect()
    ):
        scores[lag].append((float(f"{total:.9g}"), alpha_idx))
    return [min(scores[lag], default=(0, 0))[1] for lag in range(backtests + 1)]


def _estimate_error_bounds(train_df: DataFrame, coverage: float) -> DataFrame:
    """Count ``errors`` per ``learner`` and ``band``, with ``lower`` and ``upper`` quantiles from a histogram."""
    error = (col("actual") - col("forecast")) / col("deviation")
    bins = train_df.groupBy(
        "learner", "band", floor(error * ERROR_STEPS).alias("step")
    ).agg(count("*").alias("count"), count_if(col("actual") == 0).alias("zeros"))
    window = Window.partitionBy("learner", "band")
    tail = (1 - coverage) / 2
    bins = bins.withColumn(
        "share",
        F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window),
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("step")))

    # Extend the interval down to zero when the share of zero-demand outcomes is at least the tail probability.
    lower = when(F.sum("zeros") >= tail * F.sum("count"), float("-inf")).otherwise(
        quantile(tail) / ERROR_STEPS
    )
    upper = (quantile(1 - tail) + 1) / ERROR_STEPS
    error_count = F.sum("count").alias("errors")
    return bins.groupBy("learner", "band").agg(
        error_count, lower.alias("lower"), upper.alias("upper")
    )
