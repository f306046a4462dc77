"""Win, draw and loss probabilities for a season, from a model trained on earlier seasons."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from pitchledger.functions.aggregates import named_columns
from pitchledger.functions.literals import literal
from pitchledger.operators.joins import role_join
from pitchledger.plans.matches import IS_PLAYED
from pitchledger.workspace import materialize

CURRENT_SEASON_START = date(2024, 7, 1)

# Half-life of the exponential decay applied to match weights.
HALF_LIFE_DAYS = 730
# Clip goal margins: larger ones say little more about strength and are often data entry errors.
MAX_MARGIN = 5
# Shrink each team's strength towards the average with a prior of this many drawn matches.
PRIOR_MATCHES = 4
# Lower bound on the predicted probability of each outcome.
MIN_PROBABILITY = 0.001

_MARGIN = "bigint(home_team_score) - away_team_score"
# Class label: 0 for a home win, 1 for a draw, 2 for an away win.
_LABEL = f"1 - signum({_MARGIN})"


def predict_outcome_probabilities(
    matches: DataFrame, season_start: date = CURRENT_SEASON_START
) -> DataFrame:
    """Predict probabilities for matches from ``season_start`` on, with the ``outcome`` if known.

    Team strength is the recency-weighted mean goal margin in earlier matches. A multinomial
    logistic regression maps the strength difference to probabilities. Training uses leave-one-out
    strengths to avoid target leakage, which would make the model overconfident.
    """
    start_date = literal(season_start)
    margin = f"least(greatest({_MARGIN}, -{MAX_MARGIN}), {MAX_MARGIN})"
    weight = f"pow(0.5, datediff({start_date}, match_date) / {HALF_LIFE_DAYS})"
    past_matches = matches.filter(
        f"{IS_PLAYED} AND match_date < {start_date}"
    ).selectExpr("*", f"{weight} AS own_weight", f"{weight} * {margin} AS own_margin")
    forecast_matches = matches.filter(f"match_date >= {start_date}").selectExpr(
        "*", "0D AS own_weight", "0D AS own_margin"
    )
    stack_expr = "stack(2, home_team_id, own_margin, away_team_id, -own_margin) AS (team_id, margin)"
    team_totals = (
        past_matches.selectExpr(stack_expr, "own_weight")
        .groupBy("team_id")
        .agg(*named_columns(margin="sum(margin)", weight="sum(own_weight)"))
    )
    team_totals = materialize(team_totals, "team-records")

    # Add one evenly matched example per class so the training data always has all three classes.
    prior = matches.sparkSession.sql(
        "SELECT 0D AS edge, explode(array(0D, 1D, 2D)) AS label"
    )
    # Rounding ``edge`` reduces any number of matches to a few thousand weighted examples.
    training_data = (
        _with_strength_difference(past_matches, team_totals)
        .selectExpr("round(edge, 2) AS edge", "label")
        .union(prior)
    )
    training_data = materialize(
        training_data.groupBy("edge", "label").count(), "examples"
    )
    assembler = VectorAssembler(inputCols=["edge"], outputCol="features")
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    model = regression.fit(assembler.transform(training_data))

    predictions = model.transform(
        assembler.transform(_with_strength_difference(forecast_matches, team_totals))
    )
    return predictions.withColumn("chances", vector_to_array("probability")).selectExpr(
        "match_id",
        "get(array('H', 'D', 'A'), int(label)) AS outcome",
        *(
            f"{MIN_PROBABILITY}D + {1 - 3 * MIN_PROBABILITY}D * chances[{label}] AS {name}"
            for label, name in enumerate(("p_home", "p_draw", "p_away"))
        ),
    )


def _with_strength_difference(matches: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Return each match's label and ``edge``: home minus away strength, excluding that match."""

    def build_strength_expr(side: str, sign: str) -> str:
        denominator = f"{side}_weight - own_weight + {PRIOR_MATCHES}"
        return f"nvl(({side}_margin {sign} own_margin) / ({denominator}), 0)"

    joined = role_join(
        matches, team_totals, "team_id", ["home", "away"], spread_by="match_id"
    )
    strength_diff = (
        f"{build_strength_expr('home', '-')} - {build_strength_expr('away', '+')}"
    )
    return joined.selectExpr(
        "match_id", f"{strength_diff} AS edge", f"{_LABEL} AS label"
    )
