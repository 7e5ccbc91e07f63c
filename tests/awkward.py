"""Small edge-case datasets for all input tables, covering ties, boundaries, late arrivals and malformed records.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

from tests.support import add_files, at, line, topic

HOUR, DAY = 3600, 86_400

SOCK_TYPES = [
    "trail crew",
    "crew trail",
    "Trail crew",
    "",
    "bouclé",
    "boucle\u0301",
    "party 🧦",
    "～ wave",
]
SUPPLIER_NAMES = ["Mill", "Mill ", 'The "Best" \\ Co', "", "織物", "Loom", "Weave"]
SOCK_IDS = [1, 1, 1, 2, 3, 4, -5, 5_000_000_000]

# Order timestamps cluster around hour boundaries, midnights and the daylight saving time transition.
BASE_TIMES_SECONDS = [
    0,
    HOUR,
    2 * HOUR,
    DAY,
    7 * DAY,
    7 * DAY + HOUR,
    14 * DAY,
    28 * DAY + HOUR,
    55 * DAY + 2 * HOUR,
]
OFFSETS_SECONDS = [
    -65,
    -60,
    -10,
    -5.001,
    -5,
    -2.5,
    -0.001,
    0,
    0,
    0.001,
    2.5,
    5,
    5.001,
    10,
    60,
    125,
    1925,
    1925.001,
]

MALFORMED_LINES = [
    None,
    "",
    ";;;;;",
    "sock_id;supplier_id;supplier_name;sock_type;price;quantity",
    "1;2;Mill;crew;3.0;",
    "1;2;Mill;grip; yoga;3.0;4",
    "1;9223372036854775808;Mill;crew;3.0;4",
    "1;2;Mill;crew;3,5;4",
    "1;2;Mill;crew;1e16;4",
    "1;2;Mill;crew;3.0;2\r",
]

# Cumulative fraction of each topic delivered by each run. Sales and purchases alternate as the lagging stream.
CUMULATIVE_BATCH_FRACTIONS = {
    "sale_topic": (0.29, 0.51, 1),
    "purchase_topic": (0.16, 0.72, 1),
    "catalog_topic": (0.5, 0.5, 1),
    "sink_topic": (0, 0.6, 1),
}


def make_envelope(**payload) -> str:
    return json.dumps({"schema": {}, "payload": payload})


def make_catalog_message(
    sock=1, price=1.0, sock_type="crew", supplier_id=1, name="Mill"
) -> str:
    return make_envelope(
        name=name, id=sock, supplier_id=supplier_id, type=sock_type, buy_price=price
    )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    nan, infinity = float("nan"), float("inf")
    return {
        "suppliers": [
            (1, "Mill"),
            (2, SUPPLIER_NAMES[2]),
            (3, "Loom"),
            (7, "Loom"),
            (8, ""),
            (9, "Idle; Ltd"),
        ],
        "socks": [
            (1, "trail crew", 2.0, 1),
            (2, "trail crew", 2.0, 2),
            (3, "", 3.785, 3),
            (4, "party 🧦", nan, 2),
            (6, "bouclé", infinity, 1),
            (7, "crew trail", -1.0, 7),
            (9, "bouclé", 2.5, 3),
            (5_000_000_000, "crew trail", 4.5, 404),
        ],
        "sock_inserts": [
            (
                rng.randint(1, 4),
                rng.choice([*SOCK_TYPES, None, "🧦" * 512, "x" * 513]),
                rng.choice([1.5, 1.5, -2.0, nan, None]),
                rng.choice([1, 1, 2, 404, None]),
            )
            for _ in range(150)
        ],
        "supplier_inserts": [
            (2, "Mill"),
            (1, "b "),
            (1, None),
            (1, "b "),
            (1, ""),
            (3, "😀" * 512),
            (0, "x" * 513),
        ],
        "stored_sales": [
            ("1", "Mill", "crew", 1.0),
            ("07", "Mill", "crew", 2.0),
            ("9", "Mill", "crew", 1.004),
        ],
        "sale_topic": topic(
            [
                (-DAY, line(sock=9)),
                *_make_order_records(rng, 45, ["2.02", "3.00", "3.005", "9.5", "-1"]),
            ]
        ),
        "purchase_topic": topic(
            _make_order_records(rng, 25, ["2", "2.40", "2.41", "25e-1", "0", "+03.785"])
        ),
        "catalog_topic": _make_catalog_records(rng),
        "sink_topic": topic(_make_sink_records(rng)),
    }


def make_boundary_value_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables plus orders with boundary values for ids, amounts and timestamps."""
    tables = make_edge_case_tables(seed=1)
    timestamps = [
        datetime(2, 1, 1),
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 58),
        datetime(9998, 1, 1),
    ]
    record_ids = [-(2**63), -1, 2**63 - 2, 2**63 - 1]
    for name, price, quantity in [
        ("sale_topic", "9" * 16, 2**31 - 1),
        ("purchase_topic", "9" * 15, -(2**31)),
    ]:
        text = line(2**63 - 1, price, quantity, supplier=-(2**63))
        tables[name] += [
            (record_id, timestamp, None, text)
            for record_id, timestamp in zip(record_ids, timestamps)
        ]
    return tables


def write_incremental_batches(input_dir: Path) -> Iterator[str]:
    """Write the edge-case tables in incremental batches, yielding after each batch."""
    tables = make_edge_case_tables()
    add_files(
        input_dir,
        **{
            name: rows
            for name, rows in tables.items()
            if name not in CUMULATIVE_BATCH_FRACTIONS
        },
    )
    batch_offsets = {
        name: [round(fraction * len(tables[name])) for fraction in (0, *fractions)]
        for name, fractions in CUMULATIVE_BATCH_FRACTIONS.items()
    }
    for run in range(3):
        yield add_files(
            input_dir,
            **{
                name: tables[name][offsets[run] : offsets[run + 1]]
                for name, offsets in batch_offsets.items()
            },
        )


def _make_order_records(
    rng: random.Random, orders_per_base_time: int, prices: list[str]
) -> list[tuple[float, str | None]]:
    arrivals = []
    for base_time in BASE_TIMES_SECONDS:
        for _ in range(orders_per_base_time):
            event_time, supplier_id = base_time + rng.choice(
                OFFSETS_SECONDS
            ), rng.randint(1, 6)
            name = rng.choice(SUPPLIER_NAMES[supplier_id - 1 : supplier_id + 1])
            quantity = rng.choice([-2, 0, 1, 1, 2, 3, 5, 12])
            text = line(
                rng.choice(SOCK_IDS),
                rng.choice(prices),
                quantity,
                rng.choice(SOCK_TYPES),
                supplier_id,
                name,
            )
            text = rng.choices(
                [text, f"{text};;", rng.choice(MALFORMED_LINES)], [16, 1, 2]
            )[0]
            for _copy in range(rng.choices([1, 2], [9, 1])[0]):
                delay = rng.choices(
                    [0, 5.0005, 8, 100, 2 * HOUR, 30 * DAY], [12, 2, 2, 1, 1, 1]
                )[0]
                arrivals.append((event_time + delay, event_time, text))
    return [
        (event_time, text)
        for _, event_time, text in sorted(arrivals, key=lambda arrival: arrival[0])
    ]


def _make_catalog_records(rng: random.Random) -> list[tuple]:
    records = []
    for record_id in range(200):
        text = make_catalog_message(
            rng.choice([*SOCK_IDS, 8]),
            rng.choice([2, 2, 2.4, 2.005]),
            rng.choice(SOCK_TYPES[:2]),
        )
        text = rng.choices(
            [
                text,
                text[:-1],
                None,
                make_envelope(id=1),
                make_catalog_message(sock="1"),
            ],
            [20, 1, 1, 1, 1],
        )[0]
        lane = rng.choices(["sale", "purchase", "Sale"], [5, 5, 1])[0]
        records.append((record_id, at(rng.choice(BASE_TIMES_SECONDS)), lane, text))
    return records


def _make_sink_records(rng: random.Random) -> list[tuple[float, str | None]]:
    records = []
    for _ in range(60):
        sock_id = rng.choice(["1", "7", "007", ""])
        text = make_envelope(
            id=sock_id,
            name=rng.choice(SUPPLIER_NAMES),
            type="",
            sale=rng.randint(-3, 9),
        )
        malformed_messages = [
            None,
            text[:-2],
            text.replace('\\"', '"'),
            make_envelope(id=1, name="", type="", sale=1),
        ]
        records.append(
            (
                rng.choice(BASE_TIMES_SECONDS),
                rng.choice([text] * 8 + malformed_messages),
            )
        )
    return records
