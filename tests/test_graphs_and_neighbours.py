"""Test iterative and pairwise operators against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from contextlib import nullcontext
from itertools import combinations
from math import dist
from random import Random

import numpy as np
import pytest

from pitchledger.jobs import analytics
from pitchledger.operators import near_duplicates
from pitchledger.operators.graph import connected_components
from pitchledger.operators.near_duplicates import one_edit_pairs
from pitchledger.operators.neighbours import nearest_neighbours
from tests.support.frames import (
    row_multiset,
    make_df,
    large_table_paths,
    collect_rows,
    write_folder,
)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = Random(1).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5, leaf) for leaf in range(-3, 40)),
        (5, 6),
        (6, 5),
    ]
    nodes = make_df(spark, "node bigint", [(n,) for n in (*chain, *range(-3, 40), 999)])
    components = connected_components(
        nodes, make_df(spark, "source bigint, target bigint", edges)
    )
    assert row_multiset(components) == row_multiset(
        [
            *((n, 100, 100) for n in chain),
            *((n, -3, 43) for n in range(-3, 40)),
            (999, 999, 1),
        ]
    )


@pytest.mark.parametrize(
    "paths", [nullcontext, large_table_paths], ids=["few clubs", "many"]
)
def test_club_rank_matches_reference_pagerank(spark, tmp_path, dirty_tables, paths):
    teams = [*dirty_tables["teams"], (50,), (51,)]
    transfers = [*dirty_tables["transfer_history"], (900, 1, 1, 50)]
    clubs = [team[0] for team in teams]
    edges = [
        (t[2], t[3]) for t in transfers if t[2] != t[3] and {t[2], t[3]} <= set(clubs)
    ]
    out_degree = Counter(seller for seller, _ in edges)
    scores = dict.fromkeys(clubs, 1 / len(clubs))
    for _ in range(20):
        dangling_mass = sum(
            score for club, score in scores.items() if not out_degree[club]
        )
        contributions = dict.fromkeys(clubs, dangling_mass / len(clubs))
        for seller, buyer in edges:
            contributions[buyer] += scores[seller] / out_degree[seller]
        scores = {
            club: 0.15 / len(clubs) + 0.85 * contributions[club] for club in clubs
        }

    folder = write_folder(tmp_path, teams=teams, transfer_history=transfers)
    with paths(spark):
        actual = dict(collect_rows(analytics.club_transfer_rank(spark, folder)))
    assert actual == pytest.approx(scores, 1e-12)


@pytest.mark.usefixtures("as_if_large")
def test_elo_ratings_match_reference_implementation(spark, dirty_folder, dirty_tables):
    ratings = {team[0]: 1500.0 for team in dirty_tables["teams"]}
    monthly_results = defaultdict(list)
    match_counts = Counter()
    for _, day, home, away, home_score, away_score, *_ in dirty_tables[
        "league_matches"
    ]:
        if (
            None not in (day, home_score, away_score)
            and len({home, away} & ratings.keys()) == 2
        ):
            result = (1 + np.sign(home_score - away_score)) / 2
            monthly_results[day.year, day.month] += [
                (home, away, result),
                (away, home, 1 - result),
            ]
    for month in sorted(monthly_results):
        prev_ratings = dict(ratings)
        for team, opponent, result in monthly_results[month]:
            ratings[team] += 20 * (
                result
                - 1 / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[team]) / 400))
            )
            match_counts[team] += 1

    expected = [
        (team, float(rating), match_counts[team]) for team, rating in ratings.items()
    ]
    assert row_multiset(
        analytics.team_elo_ratings(spark, dirty_folder)
    ) == row_multiset(expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_variants", [3, near_duplicates.MAX_VARIANTS])
def test_one_edit_pairs_match_brute_force(spark, monkeypatch, max_variants):
    monkeypatch.setattr(near_duplicates, "MAX_VARIANTS", max_variants)
    rng = Random(2)
    texts = ["".join(rng.choices("aé😀 ", k=rng.randrange(7))) for _ in range(250)]
    texts += [
        *("x" * 150 + suffix for suffix in ("", "y", "z", "yz", "zy")),
        "w" + "x" * 150,
        None,
    ]
    towns = ["a", "a", "a", "b", None]
    rows = [(n, rng.choice(towns), text) for n, text in enumerate(texts * 2)]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations([row for row in rows if None not in row], 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 1
    ]
    people = make_df(spark, "id bigint, town string, name string", rows)
    assert row_multiset(
        one_edit_pairs(people, "id", "name", within=["town"])
    ) == row_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_nearest_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    point_sets = [
        rng.normal(size=(400, 3)),
        rng.normal(size=(100, 3)) * 1e-6,
        rng.integers(0, 3, size=(100, 3)),
        np.ones((200, 3)),
        [[1e12, 0, 0], [-500, 2, 2]],
    ]
    groups = {
        "mixed": np.vstack(point_sets),
        "three": np.eye(3),
        "one": np.eye(1, 3),
        None: np.eye(3),
    }
    labelled = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    rows = [(n, *row) for n, row in enumerate(labelled)]
    points = make_df(spark, "n bigint, kind string, x double, y double, z double", rows)

    actual = defaultdict(dict)
    for n, neighbour, distance in collect_rows(
        nearest_neighbours(points, "n", "xyz", 5, within="kind")
    ):
        actual[n][neighbour] = distance
    for n, kind, *point in rows:
        distances = {
            m: dist(point, other_point)
            for m, other_kind, *other_point in rows
            if kind and other_kind == kind
        }
        distances.pop(n, None)
        assert sorted(actual[n].values()) == pytest.approx(
            sorted(distances.values())[:5], 1e-12
        )
        assert actual[n] == pytest.approx(
            {neighbour: distances[neighbour] for neighbour in actual[n]}, 1e-12
        )
