"""Transfer market analytics: spending, record fees and the club transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.operators.graph import connected_components, page_rank
from pitchledger.operators.joins import role_join
from pitchledger.operators.skew import HotKeys, find_hot_keys_by_column, skew_aware_join
from pitchledger.plans.cleaning import filter_known_players
from pitchledger.schema import MONEY, MONEY_TOTAL, TRANSFERS

FEE_QUANTILES = {"fee_p50": 0.5, "fee_p90": 0.9, "fee_p99": 0.99}
# A KLL sketch of this size has a rank error below 0.1% at 99% confidence.
FEE_SKETCH_SIZE = 4096


def team_balance(
    transfers: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each club's transfer counts, fees spent and received, and net spend."""
    unpivot_expr = (
        "stack(2, to_team_id, true, from_team_id, false) AS (team_id, is_buyer)"
    )
    totals = (
        filter_known_players(transfers, players, TRANSFERS)
        .selectExpr(unpivot_expr, "trans_fee")
        .groupBy("team_id")
        .agg(
            *named_columns(
                signings="count_if(is_buyer)",
                departures="count_if(NOT is_buyer)",
                spent="sum(trans_fee) FILTER (WHERE is_buyer)",
                received="sum(trans_fee) FILTER (WHERE NOT is_buyer)",
            )
        )
    )
    return teams.join(totals, "team_id", "left").selectExpr(
        "team_id",
        "team_name",
        *(f"nvl({name}, 0) AS {name}" for name in totals.columns[1:]),
        f"CAST(nvl(spent, 0) - nvl(received, 0) AS {MONEY_TOTAL}) AS net_spend",
    )


def country_flows(
    transfers: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Aggregate transfers, distinct players and fees by year, selling country and buying country."""
    hot_keys = find_hot_keys_by_column(
        transfers, "player_id", "from_team_id", "to_team_id"
    )
    valid_transfers = filter_known_players(
        transfers, players, TRANSFERS, hot_keys["player_id"]
    )
    enriched_transfers = _with_countries(
        valid_transfers, teams, ["from", "to"], hot_keys
    )
    year = F.expr("year(trans_date) AS transfer_year")
    return enriched_transfers.groupBy(year, "from_country", "to_country").agg(
        *named_columns(
            transfers="count(*)",
            distinct_players="count(DISTINCT player_id)",
            total_fee="sum(trans_fee)",
            top_fee="max(trans_fee)",
        )
    )


def record_progression(transfers: DataFrame, players: DataFrame) -> DataFrame:
    """Return transfers whose fee is the daily maximum and exceeds all fees on earlier dates."""
    priced_transfers = transfers.filter(
        "trans_date IS NOT NULL AND trans_fee IS NOT NULL"
    )
    # Aggregating to one row per day keeps the unpartitioned window and the broadcast small.
    prior_window = (
        "OVER (ORDER BY trans_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    record_days = (
        filter_known_players(priced_transfers, players, TRANSFERS)
        .groupBy("trans_date")
        .agg(*named_columns(trans_fee="max(trans_fee)"))
        .selectExpr("*", f"max(trans_fee) {prior_window} AS previous_record")
        .filter("previous_record IS NULL OR trans_fee > previous_record")
    )
    record_transfers = priced_transfers.join(
        F.broadcast(record_days), ["trans_date", "trans_fee"]
    )
    names = players.select("player_id", "player_name")
    return skew_aware_join(
        record_transfers, names, "player_id", spread_by="trans_id", hot=priced_transfers
    ).select("trans_id", "trans_date", "player_name", "trans_fee", "previous_record")


def fee_quantiles(transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive transfer fees per year and buying country.

    Fees are sketched as integer cents, so each estimate exactly matches an observed fee.
    """
    paid_transfers = transfers.filter("trans_date IS NOT NULL AND trans_fee > 0")
    enriched_transfers = _with_countries(paid_transfers, teams, ["to"])
    sketch = f"kll_sketch_agg_bigint(bigint(trans_fee * 100), {FEE_SKETCH_SIZE})"
    grouped = enriched_transfers.groupBy(
        *named_columns(transfer_year="year(trans_date)", country="to_country")
    )
    return grouped.agg(*named_columns(transfers="count(*)", cents=sketch)).selectExpr(
        "* EXCEPT (cents)",
        *(
            f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01BD AS {MONEY}) AS {name}"
            for name, rank in FEE_QUANTILES.items()
        ),
    )


def transfer_markets(transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Assign each club to a market: its connected component in the graph of paid transfers."""
    edges = _club_edges(transfers.filter("trans_fee > 0"), teams)
    components = connected_components(teams.selectExpr("team_id AS node"), edges)
    return components.selectExpr(
        "node AS team_id", "component AS market_id", "size AS market_size"
    )


def club_rank(
    transfers: DataFrame, teams: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each club's PageRank, treating each transfer as an edge from seller to buyer."""
    nodes = teams.selectExpr("team_id AS node")
    scores = page_rank(nodes, _club_edges(transfers, teams), iterations, damping)
    return scores.withColumnRenamed("node", "team_id")


def _with_countries(
    transfers: DataFrame,
    teams: DataFrame,
    roles: list[str],
    hot_keys: dict[str, HotKeys] | None = None,
) -> DataFrame:
    countries = teams.select("team_id", "country")
    return role_join(
        transfers, countries, "team_id", roles, spread_by="trans_id", hot=hot_keys
    )


def _club_edges(transfers: DataFrame, teams: DataFrame) -> DataFrame:
    """Return transfers between two different known clubs as (source, target) edges."""
    edges = transfers.filter("from_team_id != to_team_id")
    for join_key, hot_keys in find_hot_keys_by_column(
        transfers, "from_team_id", "to_team_id"
    ).items():
        team_ids = teams.selectExpr(f"team_id AS {join_key}")
        edges = skew_aware_join(
            edges, team_ids, join_key, "left_semi", spread_by="trans_id", hot=hot_keys
        )
    return edges.selectExpr("from_team_id AS source", "to_team_id AS target")
