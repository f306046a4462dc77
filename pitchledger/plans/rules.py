"""League business rules, thresholds and the messages written to error tables and the log."""

from __future__ import annotations

from datetime import date

from pitchledger.operators.quality import Repair, Rule

# Default reference date for calculating ages and the duration of open-ended spells.
DEFAULT_AS_OF = date(2025, 1, 1)

# Squads over the size limit are reported; players over the minutes threshold count as regulars.
SQUAD_LIMIT = 11
REGULAR_PLAYER_MINUTES = 300
HAT_TRICK_GOALS = 3

# Downstream consumers of the error tables and the log depend on this exact wording.
ORPHAN_REASON = "ForeignKeyViolation: player_id not present in players table"
SQUAD_REASON = "Team has more than {limit} players"

# Card validation rules and their error messages, evaluated before any repair.
CARD_RULES = (
    Rule("red_cards > 1", "Red Cards greater than 1, should be 1"),
    Rule("yellow_cards > 2", "Yellow Cards greater than 2, should be maximum 2"),
    Rule(
        "yellow_cards = 2 AND red_cards IS DISTINCT FROM 1",
        "If there are any yellow cards = 2, then player should have a red card",
    ),
)

# Card repairs, applied in order.
CARD_REPAIRS = (
    Repair("red_cards", "1", where="red_cards > 1"),
    Repair("yellow_cards", "2", where="yellow_cards > 2"),
    Repair("red_cards", "1", where="yellow_cards = 2"),
)
