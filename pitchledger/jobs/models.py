"""Machine learning jobs over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans import forecasts, scouting
from pitchledger.plans.rules import DEFAULT_AS_OF
from pitchledger.sources.deliveries import DataFolder


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regular's five nearest neighbours in the same position, as possible replacements.

    A regular has played more than 300 minutes. Distance is computed on goals and assists per
    90 minutes and the fraction of a match typically played.
    """
    data = DataFolder(spark, data_dir)
    return scouting.similar_players(data.stats, data.players)


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player with more than 300 minutes to a style cluster, numbered 0 to 4.

    Players are clustered on goals, assists and yellow cards per 90 minutes. Cluster ids are
    arbitrary and can change when the data changes.
    """
    data = DataFolder(spark, data_dir)
    return scouting.style_clusters(data.stats, data.players)


def market_value_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each player's market value from position, age and match stats.

    The estimate is returned alongside the recorded value. It can be used to impute missing
    values, and a large residual indicates a value worth checking.
    """
    data = DataFolder(spark, data_dir)
    return scouting.estimated_values(data.players, data.stats, as_of)


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    season_start: date = forecasts.CURRENT_SEASON_START,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches from ``season_start`` onwards.

    The model is trained only on earlier matches, so ``outcome`` can be used for holdout evaluation.
    """
    return forecasts.predict_outcome_probabilities(
        DataFolder(spark, data_dir).matches, season_start
    )
