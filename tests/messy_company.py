"""Generate a random company dataset with schema-valid tables and as many edge cases as possible.

All data, including the malformed JSON and invalid dates, is synthetic. Values are drawn from
small pools so that ties, duplicates and collisions are common.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product
from random import Random
from typing import Any

from seatsweep.schema import COST, DATE, ID, INT, STORED_TABLES, TEXT, TIME, Field
from tests.builders import Record, days_ago, utc

EDGE_CASE_TEXTS = ["", " ", " padded ", 'say "hi", ok', "two\nlines", "cr\r\nlf", "\\N"]
EDGE_CASE_TEXTS += ["100%s", "é😀", "#1"]
STATUSES = (
    ["ACTIVE"] * 12
    + ["UNDER_REVIEW", "CANCELLED"] * 2
    + ["ACTIVE ", "active", "Àctive", ""]
)
CATEGORIES = ["chat"] * 4 + [
    "café",
    "cafe\u0301",
    "CAFE",
    "cafe ",
    "bøard",
    "board",
    "😀",
]
COSTS = [
    "100.00",
    "100.00",
    "100.01",
    "0.05",
    "0.00",
    "-33.35",
    "1234.56",
    "99999999.99",
]
EVENT_TYPES = ["LOGIN", "LOGIN", "PING", "", "😀" * 20]
START_DATES = [
    "2020-02-29",
    "2021-07-30",
    "2021-07-31",
    "2023-06-29",
    "2023-06-30",
    "2024-07-01",
]
# Days before the as-of date, many of them on or next to a threshold.
AGES = [
    -200,
    -1,
    0,
    1,
    13,
    14,
    15,
    30,
    31,
    32,
    33,
    53,
    54,
    59,
    60,
    61,
    62,
    90,
    91,
    121,
    122,
    123,
]
AGES += [150, 151, 180, 181, 182, 183, 241, 242, 274, 334, 335, 365, 366, 20_000]

# Valid and invalid text representations for each data type.
TEXT_FORMS = {
    DATE: (
        ["2024-02-29", "0001-01-01"],
        ["2023-02-29", "2024-5-7", "2024-05-07\n", "0000-01-01"],
    ),
    TIME: (
        ["2024-03-10 02:30:00"],
        ["2024-03-10T02:30:00", "2024-03-10 24:00:00", "2024-03-10"],
    ),
    INT: (
        ["7", "-2147483648", "007", 12],
        ["2147483648", "+1", " 1", "1.0", "٣", True],
    ),
    COST: (
        ["1.005", "-99999999.994", "12", 2.5],
        ["99999999.995", "1,250.00", "5.", ".5", "1e2"],
    ),
}


def messy_company(seed: int) -> dict[str, list[Record]]:
    """Generate all stored tables and raw inputs for one company from the given seed."""
    return _CompanyGenerator(seed).tables()


class _CompanyGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.team_ids, self.user_ids, self.tool_ids = (
            self.ids(12),
            self.ids(30),
            self.ids(14),
        )
        team_tool_pairs = self.random.sample(
            list(product(self.team_ids[:8], self.tool_ids[:11])), 72
        )
        self.bought = dict(zip(self.ids(len(team_tool_pairs)), team_tool_pairs))
        self.team_of = {
            user_id: self.pick(self.team_ids[1:10]) for user_id in self.user_ids
        }
        company_wide_id, *other_ids = self.bought
        self.seated = [(company_wide_id, user_id) for user_id in self.user_ids] + [
            (subscription_id, user_id)
            for subscription_id, user_id in product(other_ids, self.user_ids)
            if self.chance(
                0.6 if self.is_colleague(subscription_id, user_id) else 0.003
            )
        ]
        self.unseated = self.random.sample(
            list(product(list(self.bought)[:20], self.user_ids)), 40
        )

    def tables(self) -> dict[str, list[Record]]:
        stored_tables = self.stored_tables()
        team_names = [
            "Red Team",
            "RedTeam",
            "red team",
            "Études",
            "Zed",
            "😀",
            "\uffff",
            "",
            "x" * 100,
        ]
        team_names += ["x" * 101, None]
        tool_names = [tool["tool_name"] for tool in stored_tables["tools"][:5]] + [
            "ombrivex chat",
            None,
        ]
        return {
            **stored_tables,
            "usage_feed": self.with_copies(
                [self.ping() for _ in range(500)], resent=True
            ),
            "seat_changes": self.with_copies(
                [self.seat_change(n) for n in self.ids(220)]
            ),
            "subscription_changes": self.with_copies(
                [self.edit(n) for n in self.ids(160)]
            ),
            "import_rows": [self.import_row(n, stored_tables) for n in self.ids(900)],
            "team_roster": [
                {
                    "team_name": self.pick(team_names),
                    "member_no": self.pick([None, -1, 0, 0, 1, 2, 3]),
                }
                for _ in range(45)
            ],
            "tool_picks": [
                {
                    "pick_id": pick_id,
                    "team_name": self.pick([*team_names, "Nobody"]),
                    "tool_name": self.pick(tool_names),
                    "seat_price": self.pick([*COSTS, None]),
                }
                for pick_id in self.ids(70)
            ],
        }

    def stored_tables(self) -> dict[str, list[Record]]:
        tool_names = ["Ombrivex Chat", "😀" * 150, "Alpha", "alpha", *EDGE_CASE_TEXTS]
        emails = [
            "redteam_user0@company.example",
            *(f"User{n}@test.example" for n in range(29)),
        ]
        inactive_user_ids = self.user_ids[:3]
        usage_keys = [
            seat_key for seat_key in self.seated + self.unseated if self.chance(0.8)
        ]
        events = [
            (seat_key, self.pick(AGES))
            for seat_key in self.with_hot_key(usage_keys, 900)
        ]
        return {
            "teams": [
                {
                    "team_id": team_id,
                    "team_name": self.pick(EDGE_CASE_TEXTS),
                    "created_at": self.maybe(self.time()),
                }
                for team_id in self.team_ids
            ],
            "users": [
                {
                    "user_id": n,
                    "team_id": team_id,
                    "full_name": self.pick(EDGE_CASE_TEXTS),
                    "email": email,
                }
                for (n, team_id), email in zip(self.team_of.items(), emails)
            ],
            "tools": [
                {
                    "tool_id": tool_id,
                    "tool_name": name,
                    "vendor": self.pick([None, "", "Acme", "ACME"]),
                    "category": self.pick(CATEGORIES),
                }
                for tool_id, name in zip(self.tool_ids, tool_names)
            ],
            "subscriptions": [
                {
                    "subscription_id": subscription_id,
                    "team_id": team_id,
                    "tool_id": tool_id,
                    "plan_name": self.maybe(self.pick([*EDGE_CASE_TEXTS, "😀" * 100])),
                    "monthly_cost": self.pick(COSTS),
                    "seats_purchased": self.pick([-2, 0, 1, 2, 2, 3, 6, 7, 2**31 - 1]),
                    "start_date": self.pick(START_DATES),
                    "status": self.pick(STATUSES),
                }
                for subscription_id, (team_id, tool_id) in self.bought.items()
            ],
            "subscription_seats": [
                {
                    "seat_id": n,
                    **_seat_record(seat_key),
                    "assigned_at": days_ago(self.pick(AGES)),
                }
                for n, seat_key in zip(self.ids(len(self.seated)), self.seated)
            ],
            "usage_events": [
                {
                    "event_id": event_id,
                    **_seat_record(seat_key),
                    "event_date": days_ago(age_days),
                    "event_type": self.pick(EVENT_TYPES),
                }
                for event_id, (seat_key, age_days) in zip(self.ids(len(events)), events)
                if age_days > 60 or seat_key[1] not in inactive_user_ids
            ],
        }

    def ping(self) -> Record:
        received_at = self.time()
        event_date = received_at.date() - timedelta(
            self.pick([-1, 0, 0, 1, 7, 8, 33, 34, 61, 62])
        )
        invalid_date = self.pick([None, "", *TEXT_FORMS[DATE][1]])
        return {
            "ping_id": self.random.randrange(-5, 120),
            **self.raw_seat(self.seated[20:70] + self.unseated[:10]),
            "event_date": event_date.isoformat() if self.chance(0.9) else invalid_date,
            "event_type": self.pick(
                [None, None, *EVENT_TYPES, *EDGE_CASE_TEXTS, "x" * 21]
            ),
            "received_at": received_at,
        }

    def seat_change(self, change_id: int) -> Record:
        return {
            "change_id": change_id,
            **self.raw_seat(self.seated[25:50] + self.unseated),
            "change_type": self.pick(
                ["ASSIGN"] * 4 + ["REMOVE"] * 6 + ["remove", None]
            ),
            "changed_at": self.time(),
        }

    def edit(self, change_id: int) -> Record:
        team_id = self.pick([*self.team_ids[5:10], None])
        tool_id = self.pick([*self.tool_ids[6:], 7])
        if self.chance(1 / 3):
            team_id, tool_id = next(iter(self.bought.values()))
        return {
            "change_id": change_id,
            "team_id": team_id,
            "tool_id": tool_id,
            "plan_name": self.maybe(self.pick([*EDGE_CASE_TEXTS, "x" * 101])),
            "monthly_cost": self.maybe(self.pick(COSTS)),
            "seats_purchased": self.maybe(self.pick([0, 2, 2, 3])),
            "status": self.maybe(self.pick([*STATUSES[8:], "x" * 21])),
            "changed_at": self.time(),
        }

    def import_row(self, row_id: int, stored_tables: dict[str, list[Record]]) -> Record:
        target_table = self.pick(list(STORED_TABLES.values()))
        ids = {
            table.primary_key: self.pick(
                [self.pick(stored_tables[name])[table.primary_key]] * 8
                + [1000 + self.random.randrange(60)] * 20
                + [None]
            )
            for name, table in STORED_TABLES.items()
        }
        fields = {
            field.name: self.raw_value(
                field, self.pick(stored_tables[target_table.name])
            )
            for field in target_table.fields
            if field.dtype != ID and self.chance(0.6 if field.default else 0.97)
        }
        payload = json.dumps(
            {**fields, "Status": {"extra": [1]}}, ensure_ascii=self.chance(0.5)
        )
        invalid_payloads = [
            None,
            "",
            "null",
            f"[{payload}]",
            payload[:-1],
            payload + "}",
            "{'a': 'b'}",
        ]
        return {
            "row_id": row_id,
            "target_table": (
                target_table.name if self.chance(0.95) else self.pick([None, "TEAMS"])
            ),
            **ids,
            "payload": payload if self.chance(0.93) else self.pick(invalid_payloads),
        }

    def raw_value(self, field: Field, stored_row: Record) -> Any:
        if field.dtype == TEXT:
            new_values = [f"new {self.random.randrange(150)}"] * 8
            valid_values = [
                *new_values,
                stored_row[field.name],
                "",
                "😀" * field.max_length,
            ]
            invalid_values = ["x" * (field.max_length + 1)]
        else:
            valid_values, invalid_values = TEXT_FORMS[field.dtype]
        return self.pick(valid_values if self.chance(0.88) else [*invalid_values, None])

    def raw_seat(self, seat_keys: Sequence[tuple[int, int]]) -> Record:
        subscription_id, user_id = self.with_hot_key(seat_keys, 1)[0]
        invalid_keys = [
            (None, user_id),
            (subscription_id, None),
            (7, user_id),
            (subscription_id, 7),
        ]
        return _seat_record(
            self.pick(invalid_keys) if self.chance(0.08) else (subscription_id, user_id)
        )

    def time(self) -> datetime:
        """Return a timestamp within a microsecond of an hour boundary near midnight UTC."""
        offset = timedelta(self.pick([0, 1, 7, 8, 14]), hours=self.pick([0, 0, 1, 23]))
        return (
            utc("2024-07-01")
            + offset
            + timedelta(microseconds=self.pick([-1, 0, 0, 1]))
        )

    def ids(self, count: int) -> list[int]:
        """Sample distinct IDs, including negative and 64-bit values. ID 7 is never generated."""
        pool = [start + 2 * n for start in (-2 * count, 0, 2**60) for n in range(count)]
        return self.random.sample(pool, count)

    def with_hot_key(self, keys: Sequence[Any], count: int) -> list[Any]:
        return [
            keys[0] if self.chance(1 / 3) else self.pick(keys) for _ in range(count)
        ]

    def with_copies(self, rows: list[Record], resent: bool = False) -> list[Record]:
        duplicates = self.random.choices(rows, k=len(rows) // 4)
        if resent:
            duplicates += [{**row, "received_at": self.time()} for row in duplicates]
        return self.random.sample(rows + duplicates, len(rows) + len(duplicates))

    def is_colleague(self, subscription_id: int, user_id: int) -> bool:
        return self.team_of[user_id] == self.bought[subscription_id][0]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value: Any) -> Any:
        return value if self.chance(0.5) else None


def _seat_record(seat_key: tuple[int | None, int | None]) -> Record:
    return {"subscription_id": seat_key[0], "user_id": seat_key[1]}
