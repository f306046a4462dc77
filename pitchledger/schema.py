"""Schemas of the five league tables and their names in extracts, logs and cleaned outputs."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A column definition: CSV header, stored name and Spark SQL type."""

    header: str
    name: str
    type: str

    @property
    def feed_name(self) -> str:
        return self.header.lower()

    @property
    def feed_type(self) -> str:
        """The column's type in a feed: bigint for IDs, raw string for everything else."""
        return "bigint" if self.name.endswith("_id") else "string"


@dataclass(frozen=True)
class Table:
    """A league table definition. The first field is the primary key.

    Snapshot tables are delivered in full. The others are incremental: new and changed rows only.
    """

    name: str
    label: str
    cleaned_name: str
    feed_name: str
    file_name: str
    fields: tuple[Field, ...]
    is_snapshot: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def feed_schema(self) -> str:
        fields_ddl = ", ".join(
            f"{field.feed_name} {field.feed_type}" for field in self.fields
        )
        return f"line_id bigint, delivery_id bigint, {fields_ddl}"

    @property
    def errors_name(self) -> str:
        return f"{self.name}_errors"

    @property
    def error_history_name(self) -> str:
        return f"{self.name}_error_history"

    @property
    def errors_schema(self) -> str:
        return f"{self.schema}, reason string"


# Table definitions. Each field lists its source CSV header, stored column name and type.
TEAMS = Table(
    name="teams",
    label="Teams",
    cleaned_name="cleaned_teams",
    feed_name="teams_feed",
    file_name="teams.csv",
    fields=(
        Field("TeamID", "team_id", "bigint"),
        Field("TeamName", "team_name", "string"),
        Field("FoundedYear", "founded_year", "int"),
        Field("HomeCity", "home_city", "string"),
        Field("ManagerName", "manager_name", "string"),
        Field("StadiumName", "stadium_name", "string"),
        Field("StadiumCapacity", "stadium_capacity", "int"),
        Field("Country", "country", "string"),
    ),
    is_snapshot=True,
)

PLAYERS = Table(
    name="players",
    label="Players",
    cleaned_name="cleaned_players",
    feed_name="players_feed",
    file_name="players.csv",
    fields=(
        Field("PlayerID", "player_id", "bigint"),
        Field("TeamID", "team_id", "bigint"),
        Field("Name", "player_name", "string"),
        Field("Position", "position", "string"),
        Field("DateOfBirth", "birthdate", "date"),
        Field("Nationality", "nationality", "string"),
        Field("ContractUntil", "contract_until", "date"),
        Field("MarketValue", "market_value", MONEY),
    ),
    is_snapshot=True,
)

MATCHES = Table(
    name="league_matches",
    label="Matches",
    cleaned_name="cleaned_matches",
    feed_name="matches_feed",
    file_name="matches.csv",
    fields=(
        Field("MatchID", "match_id", "bigint"),
        Field("Date", "match_date", "date"),
        Field("HomeTeamID", "home_team_id", "bigint"),
        Field("AwayTeamID", "away_team_id", "bigint"),
        Field("HomeTeamScore", "home_team_score", "int"),
        Field("AwayTeamScore", "away_team_score", "int"),
        Field("Stadium", "stadium", "string"),
        Field("Referee", "referee", "string"),
    ),
)

STATS = Table(
    name="player_stats",
    label="Player Stats",
    cleaned_name="cleaned_player_stats",
    feed_name="stats_feed",
    file_name="player_stats.csv",
    fields=(
        Field("StatID", "stat_id", "bigint"),
        Field("PlayerID", "player_id", "bigint"),
        Field("MatchID", "match_id", "bigint"),
        Field("Goals", "goals", "int"),
        Field("Assists", "assists", "int"),
        Field("YellowCards", "yellow_cards", "int"),
        Field("RedCards", "red_cards", "int"),
        Field("MinutesPlayed", "mins_played", "int"),
    ),
)

TRANSFERS = Table(
    name="transfer_history",
    label="Player Transfers",
    cleaned_name="cleaned_transfer_history",
    feed_name="transfers_feed",
    file_name="transfers.csv",
    fields=(
        Field("TransferID", "trans_id", "bigint"),
        Field("PlayerID", "player_id", "bigint"),
        Field("FromTeamID", "from_team_id", "bigint"),
        Field("ToTeamID", "to_team_id", "bigint"),
        Field("TransferDate", "trans_date", "date"),
        Field("TransferFee", "trans_fee", MONEY),
        Field("ContractDuration", "contract_duration", "int"),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = (TEAMS, PLAYERS, MATCHES, STATS, TRANSFERS)

# Child tables whose rows are accepted only if they reference an existing player.
PLAYER_CHILDREN = (STATS, TRANSFERS)

# Tables that have an error table. All of their checks depend on the players table.
CHECKED_TABLES = (TEAMS, STATS, TRANSFERS)

MARKERS_SCHEMA = "delivery_id bigint, received_at timestamp_ntz"
CSV_LINES_SCHEMA = "line_id bigint, folder string, file_name string, line_text string"
INBOX_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, file_name string, content string"
)
INBOX_MARKERS_SCHEMA = f"marker_id bigint, {MARKERS_SCHEMA}"

# Name of each table's row count column in reports.
SIZE_COLUMNS = {
    TEAMS: "team_rows",
    PLAYERS: "player_rows",
    MATCHES: "match_rows",
    STATS: "stat_rows",
    TRANSFERS: "transfer_rows",
}
