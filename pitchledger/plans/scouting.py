"""Player similarity search, playing-style clustering and market value estimation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns, total
from pitchledger.functions.dates import age_years
from pitchledger.functions.numbers import MATCH_MINUTES, flag
from pitchledger.operators.neighbours import nearest_neighbours
from pitchledger.operators.skew import skew_aware_join
from pitchledger.plans.cleaning import repair_cards
from pitchledger.plans.rules import REGULAR_PLAYER_MINUTES
from pitchledger.workspace import materialize

STYLE_RATES = ("goals_per90", "assists_per90", "yellows_per90")
# k-means can converge to a poor local optimum. Restart with the next seed while the fraction of
# unexplained variance exceeds STYLE_RESIDUAL_SHARE, and keep the lowest-cost model.
STYLE_SEEDS = (1, 2, 3, 4, 5)
STYLE_RESIDUAL_SHARE = 0.45

# Ages outside this range come from placeholder birthdates and are treated as missing.
PLAUSIBLE_AGES = (14, 50)
# Shrink each position effect towards zero by adding this many zero-residual pseudo-observations.
POSITION_PRIOR_PLAYERS = 1
# Minimal ridge penalty to keep the regression solvable with collinear features.
VALUE_RIDGE = 1e-8


def regular_players(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Return each regular player's position, per-90 rates and mean fraction of a match played."""

    def per90_expr(column: str) -> str:
        return f"try_divide({MATCH_MINUTES}D * {total(column)}, sum(mins_played))"

    return (
        repair_cards(stats)
        .groupBy("player_id")
        .agg(
            *named_columns(
                minutes="sum(mins_played)",
                goals_per90=per90_expr("goals"),
                assists_per90=per90_expr("assists"),
                yellows_per90=per90_expr("yellow_cards"),
                match_share=f"try_divide(sum(mins_played), count(mins_played)) / {MATCH_MINUTES}",
            )
        )
        .filter(f"minutes > {REGULAR_PLAYER_MINUTES}")
        .join(players.select("player_id", "position"), "player_id")
    )


def similar_players(
    stats: DataFrame, players: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Find each regular player's nearest neighbours by performance within the same position."""
    feature_columns = ["goals_per90", "assists_per90", "match_share"]
    regulars = regular_players(stats, players)
    neighbours = nearest_neighbours(
        regulars, "player_id", feature_columns, num_neighbours, within="position"
    )
    return neighbours.toDF("player_id", "similar_player_id", "distance")


def style_clusters(
    stats: DataFrame, players: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Cluster regular players with k-means on standardised goal, assist and yellow card rates."""
    rates = materialize(
        regular_players(stats, players).select("player_id", *STYLE_RATES), "rates"
    )
    player_count, *stddevs = rates.selectExpr(
        "count(*)", *(f"stddev_pop({rate})" for rate in STYLE_RATES)
    ).first()
    if not any(stddevs):
        return rates.selectExpr("*", "0 AS cluster_id")

    scaled_rates = (
        f"{rate} / {stddev or 1}D" for rate, stddev in zip(STYLE_RATES, stddevs)
    )
    features_df = rates.withColumn("features", _feature_vector(*scaled_rates))
    k_means = KMeans(k=num_clusters, maxIter=100, tol=0.01, predictionCol="cluster_id")
    cost_threshold = STYLE_RESIDUAL_SHARE * player_count * sum(map(bool, stddevs))
    models_by_cost = {}
    for seed in STYLE_SEEDS:
        model = k_means.setSeed(seed).fit(features_df)
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= cost_threshold:
            break
    return models_by_cost[min(models_by_cost)].transform(features_df).drop("features")


def estimated_values(players: DataFrame, stats: DataFrame, as_of: date) -> DataFrame:
    """Compute each player's ``estimated_value`` by least-squares regression on log market value.

    The model is fitted on age and performance. Each prediction is then adjusted by the smoothed
    mean residual of the player's position, with null treated as its own position.

    Estimates are clipped to the range of observed values, so outlier stats cannot produce extreme
    predictions. If no player has a market value, every estimate is 1.
    """
    stat_columns = ("goals", "assists", "mins_played")
    totals = stats.groupBy("player_id").agg(
        *named_columns(**{name: f"sum({name})" for name in stat_columns})
    )
    age, (min_age, max_age) = age_years("birthdate", as_of), PLAUSIBLE_AGES
    inputs = players.join(totals, "player_id", "left").selectExpr(
        "player_id",
        "market_value",
        "ln(market_value) AS label",
        "position",
        f"if({age} BETWEEN {min_age} AND {max_age}, {age}, NULL) AS age",
        *(f"nvl({name}, 0) AS {name}" for name in stat_columns),
    )
    inputs = materialize(inputs, "value-inputs")
    training_df = inputs.filter("label IS NOT NULL")
    min_label, max_label = training_df.selectExpr(
        "nvl(min(label), 0D)", "nvl(max(label), 0D)"
    ).first()
    if min_label == max_label:
        return inputs.selectExpr(
            "player_id", "market_value", f"exp({min_label}D) AS estimated_value"
        )

    features = _feature_vector(
        *stat_columns,
        *(f"log1p(greatest({name}, 0))" for name in stat_columns),
        flag("age IS NULL"),
        *(
            f"nvl(pow(age - {(min_age + max_age) // 2}, {power}), 0)"
            for power in (1, 2, 3)
        ),
    )
    regression = LinearRegression(solver="normal", regParam=VALUE_RIDGE)
    model = regression.fit(training_df.withColumn("features", features))
    predictions = model.transform(inputs.withColumn("features", features)).selectExpr(
        "player_id",
        "market_value",
        "label",
        "prediction",
        "struct(position) AS position",
    )
    predictions = materialize(predictions, "fitted-values")
    effect_expr = f"sum(label - prediction) / (count(label) + {POSITION_PRIOR_PLAYERS})"
    position_effects = predictions.groupBy("position").agg(
        *named_columns(term=f"nvl({effect_expr}, 0)")
    )
    return skew_aware_join(
        predictions, position_effects, "position", spread_by="player_id"
    ).selectExpr(
        "player_id",
        "market_value",
        f"exp(least(greatest(prediction + term, {min_label}D), {max_label}D)) AS estimated_value",
    )


def _feature_vector(*exprs: str) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in exprs)})")
    )
