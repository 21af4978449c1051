"""Two small company datasets with known audit results. All names are fictional."""

from __future__ import annotations

from tests.builders import Record, days_ago, records

SAMPLE_TEAM_SIZES = {
    "Field Sales": 8,
    "Core Services": 6,
    "Brand": 8,
    "Insights": 6,
    "Support": 7,
}


def sample_company() -> dict[str, list[Record]]:
    """Build five teams in which every member has a seat on each of the team's subscriptions."""
    tools = records(
        "tool_name category",
        ("Taskhorn", "project-management"),
        ("Planwick Boards", "project-management"),
        ("Duely", "project-management"),
        ("Sketchloft", "design"),
        ("Posterly", "design"),
        ("Natter", "communication"),
        ("Pingpost", "communication"),
        ("Billwell", "billing"),
        ("Planwick Charts", "analytics"),
        ("Graphorn", "analytics"),
    )
    subscription_specs = records(
        "team_id tool_id monthly_cost idle",
        (1, 1, "6400.00", 2),
        (1, 2, "5320.00", 3),
        (1, 6, "8000.00", 3),
        (2, 3, "12150.00", 5),
        (2, 7, "5784.00", 3),
        (2, 6, "4566.00", 2),
        (3, 4, "16776.00", 3),
        (3, 5, "10432.00", 6),
        (3, 6, "12000.00", 2),
        (4, 8, "10200.00", 1),
        (4, 9, "12570.00", 2),
        (4, 10, "12054.00", 6),
        (4, 6, "12654.00", 3),
        (5, 6, "14000.00", 2),
        (5, 7, "15358.00", 0),
    )
    team_sizes = enumerate(SAMPLE_TEAM_SIZES.values(), start=1)
    users = [{"team_id": team_id} for team_id, size in team_sizes for _ in range(size)]
    subscriptions, seats, events = [], [], []
    for subscription_id, spec in enumerate(subscription_specs, start=1):
        member_ids = [
            n
            for n, user in enumerate(users, start=1)
            if user["team_id"] == spec["team_id"]
        ]
        subscription = {
            column: spec[column] for column in ("team_id", "tool_id", "monthly_cost")
        }
        subscriptions.append({**subscription, "seats_purchased": len(member_ids)})
        for index, user_id in enumerate(member_ids):
            seat = {"subscription_id": subscription_id, "user_id": user_id}
            seats.append(seat)
            events.append(
                {**seat, "event_date": days_ago(100 if index < spec["idle"] else 1)}
            )
    return {
        "teams": [{"team_name": name} for name in SAMPLE_TEAM_SIZES],
        "users": users,
        "tools": tools,
        "subscriptions": subscriptions,
        "subscription_seats": seats,
        "usage_events": events,
    }


def edge_case_company() -> dict[str, list[Record]]:
    """Build eight subscriptions that each cover an edge case. The idle cutoff is 2024-05-01."""
    users_by_subscription = {
        1: [1, 2, 3, 4],
        2: [1, 2, 3],
        3: [1, 2, 3],
        4: [1],
        6: [5, 6],
        7: [5],
        8: [5, 6],
    }
    return {
        "teams": [{}, {}],
        "users": [{"team_id": team_id} for team_id in (1, 1, 1, 1, 2, 2)],
        "tools": records(
            "tool_name category",
            ("PlanA", "pm"),
            ("PlanB", "pm"),
            ("PlanC", "pm"),
            ("DrawA", "design"),
            ("DrawB", "design"),
            ("ChatA", "chat"),
        ),
        "subscriptions": records(
            "team_id tool_id monthly_cost seats_purchased status",
            (1, 1, "400.00", 4, "ACTIVE"),  # exactly half idle
            (
                1,
                2,
                "100.00",
                3,
                "ACTIVE",
            ),  # counts as used due to a future event and a ping
            (
                1,
                3,
                "100.01",
                6,
                "ACTIVE",
            ),  # unassigned seats; wasted spend ends in half a cent
            (1, 4, "90.00", 1, "CANCELLED"),
            (1, 5, "60.00", 2, "ACTIVE"),  # no seats assigned
            (2, 4, "80.00", 1, "UNDER_REVIEW"),  # more seats assigned than purchased
            (2, 5, "50.00", 0, "ACTIVE"),  # no seats purchased
            (2, 6, "30.00", 2, "ACTIVE"),  # fully used
        ),
        "subscription_seats": [
            {"subscription_id": subscription_id, "user_id": user_id}
            for subscription_id, user_ids in users_by_subscription.items()
            for user_id in user_ids
        ],
        "usage_events": records(
            "subscription_id user_id event_date event_type",
            (1, 1, "2024-01-10", "LOGIN"),
            (1, 1, "2024-06-29", "LOGIN"),
            (1, 1, "2024-06-29", "LOGIN"),
            (1, 2, "2024-05-01", "LOGIN"),
            (1, 3, "2024-04-30", "LOGIN"),
            (2, 1, "2024-07-15", "LOGIN"),
            (2, 2, "2024-06-20", "PING"),
            (2, 4, "2024-06-20", "LOGIN"),  # no seat
            (6, 5, "2024-02-01", "LOGIN"),
            (8, 5, "2024-06-30", "LOGIN"),
            (8, 6, "2024-06-01", "LOGIN"),
        ),
    }
