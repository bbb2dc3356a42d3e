"""Compare feed validation with Python's JSON parser. All corrupted lines are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta

import pytest

from eventlens.plans.feed import FeedStore
from eventlens.queries.loading import event_feed_ingest
from eventlens.sources.feed import validate_lines
from eventlens.sources.schemas import EVENTS_SCHEMA
from tests.support import assert_same_rows, rows, sql, table

RECEIVED_AT = datetime(2024, 4, 5, 9, 30)
VALID_LINE = '{"user_id": 1, "event_time": "2024-04-05T09:30:00"}'


def refuse(constant):
    raise ValueError(constant)


def reference_outcome(body, received_at) -> tuple:
    def reject(reason):
        return (reason, *[None] * 5)

    try:
        record = json.loads(body, parse_constant=refuse)
    except (TypeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return reject("bad_json")
    user, name, time, product, cents = map(record.get, EVENTS_SCHEMA.names)
    numbers = [value for value in (user, product, cents) if value is not None]
    if any(
        type(value) is not int or not -(2**63) <= value < 2**63 for value in numbers
    ):
        return reject("bad_type")
    if not all(isinstance(value, str | None) for value in (name, time)):
        return reject("bad_type")
    if user is None:
        return reject("no_user")
    time_match = re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", time or "", re.ASCII
    )
    try:
        time = datetime.fromisoformat(time_match[0])
    except (TypeError, ValueError):
        return reject("bad_time")
    if time > received_at + timedelta(hours=24):
        return reject("bad_time")
    return ("stored", user, name, time, product, cents)


def make_feed_df(spark, bodies, first_id=0):
    return table(
        spark,
        "event_feed",
        [(n, RECEIVED_AT, b) for n, b in enumerate(bodies, first_id)],
    )


def assert_matches_reference(spark, bodies):
    actual = validate_lines(make_feed_df(spark, bodies)).select(
        "body", "outcome", *EVENTS_SCHEMA.names
    )
    assert [
        row for row in rows(actual) if row[1:] != reference_outcome(row[0], RECEIVED_AT)
    ] == []


def test_line_must_be_a_single_json_object(spark):
    templates = ["{} x", "{}{}", "{},{}", "{},", "[{}]", "{}]", "{}]}", " \t{}\r\n"]
    templates += ["\ufeff{}", "{}//"]
    raw_bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        '""',
        '"text"',
        "true",
        VALID_LINE[:-1],
    ]
    extras = [
        '"a":NaN',
        "'a':1",
        "a:1",
        '"a":01',
        '"a":"\\x"',
        '"a":"\n"',
        "",
        '"a":[1',
        '"a":1.',
    ]
    extras += [
        '"a":1,"a":2',
        '"a":{"user_id":"x"}',
        '"User_Id":"x"',
        '"_line_hash":[1]',
    ]
    extras += [
        '"broken":1',
        '"user_id":1',
        f'"a":"{"x" * 200_000}"',
        '"a":1e999',
        '"":0',
    ]
    bodies = [template.replace("{}", VALID_LINE) for template in templates] + raw_bodies
    assert_matches_reference(
        spark, bodies + [f"{VALID_LINE[:-1]},{extra}}}" for extra in extras]
    )


def test_field_types_must_match_schema(spark):
    values = [
        "null",
        "5",
        "-0",
        "5.0",
        "5e0",
        '"5"',
        '""',
        '" Mixed\\u00e9 "',
        "true",
        "[]",
        "{}",
    ]
    values += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9" * 60,
        '"null"',
    ]
    values += ['{"a":1,"a":2}', '[{"a":1,"a":2}]', "1e999"]
    base = {"user_id": "1", "event_time": '"2024-04-05T09:30:00"'}
    lines = [base | {name: value} for name in EVENTS_SCHEMA.names for value in values]
    bodies = [
        "{" + ",".join(f'"{key}":{line[key]}' for key in line) + "}" for line in lines
    ]
    assert_matches_reference(spark, bodies)


def test_rejects_invalid_and_far_future_timestamps(spark):
    suffixes = ["", ".1", ".123456", ".1234567", ".", "Z", "+01:00", " ", "\n"]
    times = [f"2024-04-05T09:30:00{suffix}" for suffix in suffixes]
    times += [
        "2024-04-06T09:30:00",
        "2024-04-06T09:30:00.000001",
        "2024-03-10T02:30:00",
    ]
    times += ["2024-02-29T00:00:00", "2023-02-29T00:00:00", "2024-04-01T24:00:00"]
    times += [
        "2024-04-01T23:59:60",
        "0001-01-01T00:00:00",
        "0000-01-01T00:00:00",
        "2024-04-05",
    ]
    times += [
        "1582-10-10T00:00:00",
        "2024-04-05 09:30:00",
        "2024-4-5T09:30:00",
        "yesterday",
    ]
    assert_matches_reference(
        spark, [json.dumps({"user_id": 1, "event_time": t}) for t in times]
    )


def test_validates_lines_exceeding_spark_parser_limits(spark):
    extras = {
        f'"{"k" * 60_000}":1': "stored",
        f'"a":{"9" * 1100}': "stored",
        f'"a":{"[" * 998}{"]" * 998}': "stored",
        '"a":' + '{"user_id":' * 50_000 + "0" + "}" * 50_000: "stored",
        f'"product_id":{"9" * 1100}': "bad_type",
        f'"event_name":{"[" * 2000}{"]" * 2000}': "bad_type",
        f'"a":{"[" * 2000}{"]" * 1999}': "bad_json",
    }
    lines_df = validate_lines(
        make_feed_df(spark, [f"{VALID_LINE[:-1]},{extra}}}" for extra in extras])
    )
    actual = rows(lines_df.orderBy("line_id").select("outcome", "user_id"))
    assert actual == [
        (outcome, 1 if outcome == "stored" else None) for outcome in extras.values()
    ]


@pytest.mark.parametrize(
    "padding", ["", f',"long":{"9" * 1100}'], ids=["short", "long"]
)
def test_fuzzed_lines_match_reference(spark, padding):
    rng = random.Random(0)
    base_line = (
        VALID_LINE[:-1] + ',"event_name":"a\\"b","x":{"y":[1,true]},"product_id":null}'
    )

    def mutate_line() -> str:
        text = base_line
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ .-+e019'])
            text = (
                text[:position] + inserted + text[position + rng.choice([0, 1, 1, 5]) :]
            )
        return text

    def add_padding(text: str) -> str:
        return text.replace(',"x"', f'{padding},"x"')

    assert_matches_reference(spark, [add_padding(mutate_line()) for _ in range(5000)])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_is_idempotent(spark, datasets, dataset, tmp_path):
    lines = sql(
        datasets[dataset], "SELECT line_id, body, received_at FROM event_feed"
    ).fetchall()
    expected = [(line_id, *reference_outcome(*line)) for line_id, *line in lines]
    for _ in range(2):
        actual = event_feed_ingest(spark, datasets[dataset], str(tmp_path))
        assert_same_rows(actual.collect(), expected)


def test_ingest_deduplicates_overlapping_feeds_and_quarantines_invalid_lines(
    spark, tmp_path
):
    min_date_line = '{"user_id": 1, "event_time": "0001-01-01T00:00:00"}'
    store = FeedStore(spark, str(tmp_path))
    store.ingest(make_feed_df(spark, [VALID_LINE, "oops"]))
    store.ingest(make_feed_df(spark, ["oops", VALID_LINE, min_date_line], first_id=1))
    assert sorted(rows(store.events.read().select("line_id"))) == [(0,), (2,), (3,)]
    assert rows(store.quarantine.read()) == [(1, RECEIVED_AT, "oops", "bad_json")]
