"""A small edge-case dataset. All data, including the malformed messages, is synthetic.

Timestamps lie on a coarse grid with up to one microsecond of jitter, so that events tie and fall
exactly on, or next to, every boundary: a minute, half an hour, an hour, a day and a week.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from cartwheel.schema import (
    CATEGORIES,
    CLICKED,
    EVENT_TYPES,
    ORDERED,
    RATED,
    REPORTED,
    SAVED,
    VIEWED,
)
from tests.support import at

TYPES = (*EVENT_TYPES, VIEWED, VIEWED, VIEWED, CLICKED, SAVED, ORDERED)
TEXTS = (
    None,
    "",
    "Books",
    " food",
    "spam",
    "玩具",
    "gifts 🎁",
    "～",
    'a "b" \\ c',
    "x" * 5000,
)
PRICES = (None, "0.00", "-3.50", "5.00", "10.00", "10.00", "20.00", "20.01", "99999.99")
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "bad",
    "12:00:00",
    "17.03.2025",
    "1741012715599",
    "2025",
    "2025-03",
    "2025-03-09",
    "2025-02-30T00:00:00Z",
    "2025-03-09T25:61:00Z",
    "2025-03-09 02:30:00",
    "2025-03-09T23:30:00-05:00",
    "1969-12-31T23:59:59.999999Z",
    "2031-01-15T08:00:00Z",
)
MALFORMED_MESSAGES = (
    None,
    b"",
    b" \n\t",
    b"oops",
    b"7",
    b"null",
    b"{}",
    b"\xff\xfe",
    b'{"event_id": "caf\xe9"}',
    b'[{"event_id": "a"}]',
    b'{"event_id": "a", "payload": {"user_id": 1',
    b'{"event_id": "a"} trailing',
    b'{"event_id": "a"}{"event_id": "b"}',
    b"{'event_id': 'a'}",
    b'{"EVENT_ID": "a", "client": {"os": "x"}, "tags": [1], "ok": true, "n": 1.0, "s": "7"}',
    b'{"event_id": 7, "payload": "{\\"user_id\\": 1}"}',
    b'{"event_id": "a", "payload": {"user_id": "1", "item_id": 2, "price": "9.5"}}',
    b'{"event_id": "a", "payload": {"user_id": 3000000000, "item_id": 2, "quantity": 1.5}}',
    b'{\n  "event_id": "multi",\n  "payload": null\n}\n',
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    topic_log = _generate_topic_log(rng)
    return {
        "topic_log": topic_log,
        "checkpoint_offsets": _generate_checkpoint_offsets(rng, topic_log),
        "raw_events": [_generate_raw_row(rng) for _ in range(300)] * 2 + [{}],
        "bare_events": [_generate_envelope(rng) for _ in range(20)] + [{}],
        "silver_events": _generate_silver_rows(rng),
        "shop_activity": [_generate_activity_row(rng) for _ in range(60)] * 2
        + [{"event_type": VIEWED}],
    }


def _generate_timestamp(rng: random.Random, days: tuple[int, ...]) -> dt.datetime:
    return at(
        days=rng.choice(days),
        minutes=rng.choice((0, 0, 1, 30, 31, 60, 90, 150, 1410, 1439)),
        microseconds=rng.choice((-1, 0, 0, 0, 1)),
    )


def _generate_skewed_id(rng: random.Random, hot_key: int, num_ids: int) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.randrange(num_ids)


def _generate_flat_event(rng: random.Random) -> dict:
    price = rng.choice(PRICES)
    return {
        "event_id": f"e{rng.randrange(400)}",
        "event_type": rng.choice((*TYPES, "Item_Viewed")),
        "user_id": _generate_skewed_id(rng, 77, 25),
        "item_id": _generate_skewed_id(rng, 1, 14),
        "category": rng.choice((*CATEGORIES * 3, *TEXTS)),
        "price": price and Decimal(price),
        "quantity": rng.choice((None, -1, 0, 1, 1, 2, 3)),
        "rating": rng.choice((None, 0, 1, 2, 3, 4, 5, 6)),
        "reason": rng.choice(
            (None, "", "spam", "spam", "defective", "Spam", "free text")
        ),
    }


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(900):
        event_ts = _generate_timestamp(rng, (-45, -29, -22, -21, -15, -14, -8, -7, -2))
        date = (event_ts + dt.timedelta(hours=rng.choice((0, 0, 0, -5, 3)))).date()
        row = _generate_flat_event(rng) | {"event_ts": event_ts, "date": date}
        if rng.random() < 0.03:
            row |= {"user_id": 2**40, "item_id": -(2**40)}
        rows_by_key[row["event_id"], date] = row
    return list(rows_by_key.values())


def _generate_activity_row(rng: random.Random) -> dict:
    row = _generate_flat_event(rng) | {"ts": _generate_timestamp(rng, (6, 244))}
    return row | rng.choice(({}, {}, {"user_id": 2**40}, {rng.choice(list(row)): None}))


def _generate_envelope(rng: random.Random, days: tuple[int, ...] = (-2, 3, 6)) -> dict:
    payload = _generate_flat_event(rng)
    event_id = payload.pop("event_id")
    event_type = payload.pop("event_type")
    payload["price"] = None if payload["price"] is None else float(payload["price"])
    if event_type != RATED and rng.random() < 0.9:
        payload["rating"] = None
    envelope = {
        "event_id": "hot" if rng.random() < 1 / 3 else event_id,
        "event_type": event_type,
        "timestamp": _generate_timestamp(rng, days).isoformat(),
        "payload": payload,
    }
    corruptions = (
        {"timestamp": rng.choice(EDGE_CASE_TIMESTAMPS)},
        {"event_id": ""},
        {rng.choice(list(envelope)): None},
        {"payload": payload | {rng.choice(list(payload)): None}},
    )
    return envelope | rng.choice(corruptions) if rng.random() < 0.3 else envelope


def _generate_raw_row(rng: random.Random) -> dict:
    row = _generate_envelope(rng)
    if row["payload"] and rng.random() < 0.1:
        row["payload"]["price"] = rng.choice((float("nan"), float("inf"), 1e12, 0.125))
    edge_case_topic = rng.choice((None, "", "unknown", "item_a b/c=d'e%20"))
    date = rng.choice(
        (None, *(at(days=day_offset).date() for day_offset in (-2, 3, 6, 6)))
    )
    return row | {
        "topic": row["event_type"] if rng.random() < 0.9 else edge_case_topic,
        "date": date,
    }


def _generate_topic_log(rng: random.Random) -> list[dict]:
    messages = [
        (topic, value) for topic in (VIEWED, ORDERED) for value in MALFORMED_MESSAGES
    ]
    for _ in range(500):
        envelope = _generate_envelope(rng, days=(6,))
        fallback_topic = rng.choice(
            ("item_other", "audit_item_viewed", "items_feed", REPORTED)
        )
        topic = envelope["event_type"] if rng.random() < 0.85 else None
        message_json = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
        messages.append((topic or fallback_topic, message_json.encode()))
    messages += rng.sample(messages, 50)
    rng.shuffle(messages)

    records, last_offsets = [], {}
    for topic, value in messages:
        topic_partition = (topic, rng.randrange(2))
        offset = last_offsets.get(topic_partition, 2**32 - 20) + rng.choice(
            (1, 1, 1, 1, 2, 9)
        )
        last_offsets[topic_partition] = offset
        broker_ts = at(days=14, minutes=15 * len(records) + rng.choice((0, 0, 0, -600)))
        metadata = {
            "partition": topic_partition[1],
            "offset": offset,
            "broker_ts": broker_ts,
        }
        records.append({"topic": topic, "value": value, **metadata})
    return records


def _generate_checkpoint_offsets(
    rng: random.Random, topic_log: list[dict]
) -> list[dict]:
    """Generate batches whose end offsets stall, regress, or exceed the log end offset."""
    topic_partitions = sorted(
        {(record["topic"], record["partition"]) for record in topic_log}
    )[:-1]
    return [
        {
            "batch_id": batch_id,
            "topic": topic,
            "partition": partition,
            "end_offset": 2**32 - 20 + 5 * (batch_id + rng.randrange(-2, 2)),
            "committed": rng.random() < 0.5,
        }
        for topic, partition in topic_partitions
        for batch_id in range(6)
    ]
