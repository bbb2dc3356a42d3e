"""Small synthetic tables covering ties, nulls, duplicates, gaps and window boundary values."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.sources.schemas import EVENTS_SCHEMA, TABLE_SCHEMAS

START = datetime(2023, 12, 20)
DAYS = 105
ONE_MICROSECOND = timedelta(microseconds=1)
SKEWED_USER_ID = 7
STEP_NAMES = ["view_product", "add_to_cart", "checkout", "purchase"]
NON_STEP_NAMES = ["search", "Purchase", "purchase ", "", None]
EVENT_GAPS = [
    timedelta(),
    ONE_MICROSECOND,
    *[timedelta(minutes=5)] * 4,
    timedelta(minutes=30),
    timedelta(minutes=30) + ONE_MICROSECOND,
    timedelta(hours=24) - ONE_MICROSECOND,
    timedelta(hours=24),
    -timedelta(minutes=5),
]
ARRIVAL_DELAYS = [
    *[timedelta(seconds=2)] * 12,
    timedelta(hours=72),
    timedelta(hours=72) + ONE_MICROSECOND,
    timedelta(days=4),
    timedelta(days=40),
    -timedelta(days=35),
]


def write_tables(data_dir, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in TABLE_SCHEMAS}


def generate_edge_case_tables(seed: int, n_users: int = 60) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-(2**63), -3, 2**63 - 1, *range(n_users)]
    countries = ["CA", "CA", "NA", "FR", "FR", "JP", "ca", "", None]

    def random_time() -> datetime:
        # Skip days 30 to 45 to leave a gap. On one date, 02:30 does not exist in the session time zone (DST).
        day = choice([*range(30), *range(46, DAYS)])
        return (
            START
            + timedelta(days=day, hours=choice([0, 2.5, 12, 12]))
            - choice([0, 0, 1]) * ONE_MICROSECOND
        )

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_user_attributes() -> tuple:
        signup = START + timedelta(
            days=rng.randrange(-20, DAYS + 10), hours=choice([0, 0, 0, 12])
        )
        device = choice(["mobile", "mobile", "desktop", "desktop", "Mobile", None])
        return (
            maybe_null(signup),
            choice(countries),
            device,
            choice(["paid", "organic", "paid ", None]),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    events = []
    for _ in range(n_users * 12):
        user_id, event_time, product_id = (
            choice([SKEWED_USER_ID, choice(user_ids), choice(user_ids)]),
            random_time(),
            choice([1, 2, 3, 99]),
        )
        for name in STEP_NAMES[choice([0, 0, 0, 1, 2]) : choice([1, 2, 3, 4, 4])]:
            name = choice(NON_STEP_NAMES) if rng.random() < 0.1 else name
            cents = maybe_null(choice([0, -500, 100, 100, 1999, rng.randrange(90_000)]))
            event = (
                maybe_null(user_id),
                name,
                maybe_null(event_time),
                maybe_null(product_id),
                cents,
            )
            for _ in range(choice([1] * 9 + [2])):
                events.append(
                    (
                        *event,
                        min(
                            event_time + choice(ARRIVAL_DELAYS),
                            START + timedelta(days=DAYS + 2),
                        ),
                    )
                )
            event_time += choice(EVENT_GAPS)

    purchases = [event for event in events if event[1] == "purchase" and event[2]]
    payments = [
        (
            payment_id,
            user_id,
            (cents or 0) + choice([0] * 5 + [1]),
            choice(["settled"] * 6 + ["Settled", "declined"]),
            event_time + choice(EVENT_GAPS),
        )
        for payment_id, (user_id, _, event_time, _, cents, _) in enumerate(purchases)
    ]
    # Clients without a clock report the minimum timestamp (0001-01-01 00:00).
    events.append((3, "purchase", datetime.min, 1, 100, datetime.min))
    payments.append((-1, 3, 100, "settled", datetime.min))
    refund_delays = [
        timedelta(),
        -ONE_MICROSECOND,
        timedelta(days=2),
        timedelta(days=14),
        timedelta(days=14) + ONE_MICROSECOND,
    ]
    refunded_payments = [payments[-1], *rng.choices(payments, k=len(payments) // 3)]
    refunds = [
        (
            refund_id,
            maybe_null(payment[0]),
            choice([0, 50, payment[2]]),
            payment[4] + choice(refund_delays),
            maybe_null("made up"),
        )
        for refund_id, payment in enumerate(refunded_payments)
    ]
    change_types = ["upsert", "upsert", "delete", "DELETE", None]
    end_times = [None, datetime(9999, 12, 31), START]
    arms = ["control", "treatment"] * 4 + ["Control", None]
    return {
        "shop_users": [
            (user_id, *random_user_attributes())
            for user_id in user_ids
            if rng.random() < 0.9
        ],
        "shop_events": with_duplicates(events),
        "event_feed": [
            (
                i,
                event[5],
                json.dumps(
                    dict(zip(EVENTS_SCHEMA.names, event)), default=datetime.isoformat
                ),
            )
            for i, event in enumerate(events[:200])
        ],
        "user_updates": with_duplicates(
            [
                (
                    i,
                    maybe_null(choice([*user_ids, 900])),
                    choice(change_types),
                    START + choice(EVENT_GAPS),
                    *random_user_attributes(),
                )
                for i in range(n_users * 2)
            ]
        ),
        "payments": payments,
        "refunds": with_duplicates(refunds),
        "subscriptions": [
            (
                i,
                choice(user_ids[:20]),
                random_time(),
                choice([*end_times, random_time(), random_time()]),
                maybe_null(choice([0, 900, 900])),
            )
            for i in range(n_users)
        ],
        "survey_answers": [
            (
                i,
                maybe_null(choice(user_ids[:15])),
                random_time(),
                maybe_null(rng.randrange(-1, 12)),
                None,
            )
            for i in range(n_users * 4)
        ],
        "account_links": with_duplicates(
            [
                (
                    choice([*user_ids, 500]),
                    maybe_null(choice([*user_ids, 501])),
                    random_time(),
                )
                for _ in range(n_users // 2)
            ]
            + [(502, 502, START), (503, None, START)]
        ),
        "experiment_assignments": with_duplicates(
            [
                (
                    maybe_null(choice(user_ids)),
                    choice("aabbc"),
                    choice(arms),
                    random_time(),
                )
                for _ in range(n_users * 3)
            ]
        ),
        "experiment_plans": [("a", 0.5), ("b", 0.1), ("c", None), ("A", 1.0)],
        "country_rollouts": [
            ("CA", None),
            ("NA", date(2030, 1, 1)),
            ("FR", date(2024, 2, 14)),
            ("JP", date(2024, 3, 25)),
            ("KE", date(2024, 1, 8)),
        ],
        "products": [
            (1, "lamp", "home", 100),
            (2, "mug", None, None),
            (3, "hat", "Home ", 5),
        ],
    }
