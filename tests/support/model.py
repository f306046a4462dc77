"""Pure-Python reference model of the refresh that applies deliveries sequentially to dicts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pitchledger.functions.fields import NULL_TOKENS
from pitchledger.plans.rules import CARD_RULES, ORPHAN_REASON
from pitchledger.schema import MONEY, PLAYERS, STATS, TABLES, TEAMS, TRANSFERS

_DATE_SHAPES = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})",
)


def parse_value(text, data_type: str):
    if not isinstance(text, str) or text in NULL_TOKENS:
        return text if isinstance(text, int) else None
    if data_type == "string":
        return text
    text = text.strip(" ")
    if data_type == "date":
        match = next(
            filter(
                None,
                (re.fullmatch(pattern, text, re.ASCII) for pattern in _DATE_SHAPES),
            ),
            None,
        )
        try:
            return match and date(
                **{part: int(n) for part, n in match.groupdict().items()}
            )
        except ValueError:
            return None
    if not re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return None
    number = Decimal(text)
    scale = len(text.partition(".")[2].rstrip("0"))
    if data_type == MONEY:
        return number if scale <= 2 and abs(number) < 10**16 else None
    bound = 2**31 if data_type == "int" else 2**63
    return int(number) if scale == 0 and -bound <= number < bound else None


@dataclass
class ReferenceLeague:
    tables: dict
    errors: dict = field(default_factory=dict)
    error_history: list = field(default_factory=list)
    history: list = field(default_factory=list)
    log: list = field(default_factory=list)
    counts: list = field(default_factory=list)

    @classmethod
    def after_all_deliveries(cls, data: dict[str, list[tuple]]) -> ReferenceLeague:
        league = cls(
            {table: {row[0]: row for row in data[table.name]} for table in TABLES}
        )
        for delivery, received_at in sorted(set(data["deliveries"])):
            incoming_rows = {
                table: [
                    tuple(
                        parse_value(text, column.type)
                        for text, column in zip(line[2:], table.fields)
                    )
                    for line in sorted(data[table.feed_name])
                    if line[1] == delivery
                ]
                for table in TABLES
            }
            league.apply(delivery, f"{received_at:%Y-%m-%d %H:%M:%S}", incoming_rows)
        return league

    def apply(self, delivery: int, timestamp: str, incoming_rows: dict) -> None:
        snapshot = {row[0]: row for row in incoming_rows[PLAYERS]}
        for key, existing_row in self.tables[PLAYERS].items():
            if snapshot.get(key) != existing_row:
                operation = "Updated" if key in snapshot else "Deleted"
                self.history.append((delivery, *existing_row, operation, timestamp))
        for table in TABLES:
            self.tables[table].update((row[0], row) for row in incoming_rows[table])

        player_ids = self.tables[PLAYERS].keys() - {None}
        for table in (STATS, TRANSFERS):
            orphan_keys = [
                key
                for key, row in self.tables[table].items()
                if row[1] not in player_ids
            ]
            self.errors[table] = [
                (*self.tables[table].pop(key), ORPHAN_REASON) for key in orphan_keys
            ]
        for row in self.tables[STATS].values():
            yellow, red = row[5] or 0, row[6] or 0
            violations = (red > 1, yellow > 2, yellow == 2 and red != 1)
            self.errors[STATS] += [
                (*row, rule.reason)
                for rule, violated in zip(CARD_RULES, violations)
                if violated
            ]
        squad_sizes = Counter(
            row[1] for row in self.tables[PLAYERS].values() if row[1] is not None
        )
        self.errors[TEAMS] = [
            (*row, "Team has more than 11 players")
            for key, row in self.tables[TEAMS].items()
            if squad_sizes[key] > 11
        ]

        for table, errors in self.errors.items():
            self.error_history += [(table, delivery, *row) for row in errors]
            self.log += [(delivery, row[0], table.label, row[-1]) for row in errors]
        self.counts += [
            (delivery, t.label, len(incoming_rows[t]), len(self.tables[t]))
            for t in TABLES
        ]
