"""Test sketches against exact results, and models against held-out data and simple baselines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from pitchledger.jobs import analytics, audits, models
from pitchledger.plans import careers, forecasts, scouting, transfers
from pitchledger.plans.table_audits import DOMINANT_ID_COLUMNS
from pitchledger.schema import PLAYERS, STATS
from pitchledger.sources.deliveries import DataFolder
from tests.support.frames import (
    row_multiset,
    duckdb_query,
    make_df,
    collect_rows,
    write_folder,
)

PLAYER_STATS_SQL = """
    SELECT player_id, position, ln(market_value::DOUBLE) AS log_value,
        coalesce(sum(goals), 0) AS goals, coalesce(sum(assists), 0) AS assists,
        coalesce(sum(mins_played), 0) AS minutes, avg(mins_played) AS mean_minutes,
        coalesce(sum(if(yellow_cards > 2, 2, yellow_cards)), 0) AS yellows
    FROM (SELECT * REPLACE (if(market_value > 0, market_value, NULL) AS market_value) FROM players)
    LEFT JOIN player_stats USING (player_id)
    GROUP BY ALL
"""
PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]


@pytest.fixture(scope="module")
def sample(spark, data_root) -> DataFolder:
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def figures(sample) -> pd.DataFrame:
    result = duckdb_query(sample.location, PLAYER_STATS_SQL)
    return pd.DataFrame(result.fetchall(), columns=result.columns).set_index(
        "player_id"
    )


def test_active_player_estimates_are_within_five_percent(spark):
    stats = spark.range(300_000).selectExpr(
        "id AS stat_id",
        "nullif(id div 3 + id % 7 * 1000, 5) AS player_id",
        "id div 15000 AS match_id",
    )
    matches = spark.range(19).selectExpr(
        "id AS match_id",
        "add_months(DATE'2023-01-31', nullif(int(id * 1.5), 3)) AS match_date",
    )
    appearances = stats.join(matches.dropna(), "match_id").dropna().toPandas()
    month_index = pd.to_datetime(appearances.match_date).map(
        lambda day: day.year * 12 + day.month
    )

    estimates = collect_rows(careers.active_players(stats, matches))
    assert len(estimates) == month_index.nunique()
    for month_start, row_count, monthly_active, yearly_active in estimates:
        months_ago = month_start.year * 12 + month_start.month - month_index
        assert (month_start.day, row_count) == (1, (months_ago == 0).sum())
        assert monthly_active == pytest.approx(
            appearances.player_id[months_ago == 0].nunique(), 0.05
        )
        assert yearly_active == pytest.approx(
            appearances.player_id[months_ago.between(0, 11)].nunique(), 0.05
        )


def test_fee_quantiles_are_observed_values_within_rank_tolerance(spark):
    min_fee = Decimal("9999999999000000.01")
    transfer_count = 200_000
    paid_transfers = spark.range(transfer_count).selectExpr(
        "id AS trans_id",
        "1L AS to_team_id",
        "DATE'2020-01-01' AS trans_date",
        f"CAST({min_fee} + id * 7919 % {transfer_count} AS decimal(18,2)) AS trans_fee",
    )
    teams = spark.sql("SELECT 2L AS team_id, 'Italy' AS country")
    [(year, country, count, *fees)] = collect_rows(
        transfers.fee_quantiles(paid_transfers, teams)
    )
    assert (year, country, count) == (2020, None, transfer_count)
    assert all((fee - min_fee) % 1 == 0 for fee in fees)
    assert [int(fee - min_fee) / transfer_count for fee in fees] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.005
    )


def test_fee_quantiles_of_small_groups_are_exact(spark, sample):
    exact_sql = """
        SELECT year(trans_date), country, count(*), quantile_disc(trans_fee, 0.5),
            quantile_disc(trans_fee, 0.9), quantile_disc(trans_fee, 0.99)
        FROM transfer_history LEFT JOIN teams ON team_id = to_team_id
        WHERE trans_date IS NOT NULL AND trans_fee > 0
        GROUP BY ALL
    """
    expected = duckdb_query(sample.location, exact_sql).fetchall()
    assert row_multiset(
        analytics.approx_fee_quantiles(spark, sample.location)
    ) == row_multiset(expected)


def test_heavy_keys_are_detected_with_counts_within_tolerance(spark, sample):
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(audits.approx_heavy_keys(spark, sample.location))
    }
    for table, columns in DOMINANT_ID_COLUMNS.items():
        for column in columns:
            counts = sample.stored(table).toPandas()[column].value_counts()
            for value, count in counts[counts >= 0.005 * counts.sum()].items():
                estimate = estimates.pop((table.name, column, value), None)
                if estimate or count >= 0.01 * counts.sum():
                    assert estimate == pytest.approx(count, abs=0.005 * counts.sum())
    assert not estimates


def test_similar_players_are_nearest_neighbours_within_position(spark, sample, figures):
    actual = models.similar_players(spark, sample.location).toPandas()
    distances = (
        actual.sort_values("distance").groupby("player_id").distance.agg(list).to_dict()
    )
    for _, peers in figures[figures.minutes > 300].groupby("position"):
        rates = 90 * peers[["goals", "assists"]].div(peers.minutes, axis=0)
        points = np.c_[rates, peers.mean_minutes / 90]
        for player, point in zip(peers.index, points):
            nearest = np.sort(np.linalg.norm(points - point, axis=1))[1:6]
            assert distances.pop(player, []) == pytest.approx(list(nearest), abs=1e-9)
    assert not distances


def test_style_clusters_explain_at_least_half_of_the_variance(spark, sample, figures):
    styles = (
        models.player_style_clusters(spark, sample.location)
        .toPandas()
        .set_index("player_id")
    )
    eligible = figures[figures.minutes > 300]
    rates = 90 * eligible[["goals", "assists", "yellows"]].div(eligible.minutes, axis=0)
    assert len(styles) == len(eligible)
    assert np.allclose(styles.loc[rates.index, list(scouting.STYLE_RATES)], rates)

    points = (rates - rates.mean()) / rates.std(ddof=0)
    labels = styles.cluster_id[rates.index]
    centroids = points.groupby(labels).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= (points.to_numpy() ** 2).sum() / 2
    )


def test_value_model_beats_linear_baseline_on_train_and_holdout(sample, figures):
    masked_value_expr = "if(player_id % 4 = 0, NULL, market_value) AS market_value"
    players = sample.players.selectExpr("* EXCEPT (market_value)", masked_value_expr)
    result = scouting.estimated_values(
        players, sample.stats, date(2025, 1, 1)
    ).toPandas()
    labelled = figures.dropna(subset="log_value")
    estimate = np.log(result.set_index("player_id").estimated_value[labelled.index])

    is_train = labelled.index % 4 != 0
    features = np.c_[np.ones(len(labelled)), labelled[["goals", "assists", "minutes"]]]
    baseline = (
        features @ np.linalg.lstsq(features[is_train], labelled.log_value[is_train])[0]
    )
    for mask in (is_train, ~is_train):
        target = labelled.log_value[mask]
        assert ((estimate[mask] - target) ** 2).mean() < (
            (baseline[mask] - target) ** 2
        ).mean()


def test_value_model_distinguishes_forty_positions(spark):
    values = {f"position {n}": 1000 * 1.2**n for n in range(40)}
    positions = [name for n, name in enumerate(values) for _ in range(60 - n)]
    players = [
        (n, 1, "", p, None, None, None, round(values[p]))
        for n, p in enumerate(positions)
    ]
    tables = make_df(spark, PLAYERS.schema, players), make_df(spark, STATS.schema, [])
    estimates = (
        scouting.estimated_values(*tables, date(2025, 1, 1))
        .drop("player_id")
        .distinct()
    )
    known, estimated = zip(*sorted(estimates.collect()))
    assert (
        sorted(set(estimated))
        == list(estimated)
        == pytest.approx(list(map(float, known)), 0.2)
    )


def test_outcome_model_beats_base_rate_log_loss_on_holdout_season(sample):
    predictions = (
        forecasts.predict_outcome_probabilities(sample.matches).toPandas().dropna()
    )
    train_matches = sample.matches.where("match_date < '2024-07-01'").toPandas()
    signs = np.sign(train_matches.home_team_score - train_matches.away_team_score)
    base_rates = signs.map({1: "H", 0: "D", -1: "A"}).value_counts(normalize=True)

    true_class_probs = predictions[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(predictions)), predictions.outcome.map("HDA".index)
    ]
    assert len(predictions) >= 500
    assert (
        -np.log(true_class_probs).mean()
        <= 0.97 * -np.log(predictions.outcome.map(base_rates)).mean()
    )


def test_holdout_and_undated_scores_do_not_leak_into_predictions(sample):
    altered_score_expr = (
        "if(match_date < '2024-07-01', home_team_score, 9) AS home_team_score"
    )
    altered_df = sample.matches.selectExpr(
        "* EXCEPT (home_team_score)", altered_score_expr
    )
    before, after = (
        forecasts.predict_outcome_probabilities(matches)
        .toPandas()
        .sort_values("match_id")[PROBABILITY_COLUMNS]
        for matches in (sample.matches, altered_df)
    )
    assert np.allclose(before, after, rtol=0, atol=1e-9)


@pytest.mark.parametrize("league", ["dirty", "one of each", "empty"])
def test_models_handle_dirty_minimal_and_empty_input(
    spark, dirty_folder, tmp_path, league
):
    single_row_tables = {
        "players": [(1, None, "Ana", "FW")],
        "player_stats": [(1, 1, 1, None, None, None, None, 301)],
        "league_matches": [(1, date(2024, 7, 1))],
    }
    folder = dirty_folder
    if league != "dirty":
        folder = write_folder(
            tmp_path, **({} if league == "empty" else single_row_tables)
        )

    values = models.market_value_model(spark, folder).toPandas().estimated_value
    probabilities = (
        models.match_outcome_model(spark, folder)
        .toPandas()[PROBABILITY_COLUMNS]
        .to_numpy()
    )
    assert len(values) == DataFolder(spark, folder).players.count()
    assert np.isfinite(values).all() and (values > 0).all()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (
        models.player_style_clusters(spark, folder)
        .toPandas()
        .cluster_id.between(0, 4)
        .all()
    )
    assert (
        models.similar_players(spark, folder)
        .where("player_id = similar_player_id")
        .isEmpty()
    )
