"""A small synthetic log store with a high density of edge cases.

Timestamps are sampled from a short list, so records tie and land exactly on boundaries. The data is skewed towards one
file, one IP address and one session. Positions have gaps and exceed 32 bits, and some lines are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from logkiln.sources.store import SCHEMAS
from tests.support import access_line, app_line, at

SECONDS_PER_DAY = 86_400
DAY_OFFSETS = [0, 1, 2, 3, 4, 6, 7, 8, 14, 27, 28, 29]
SECOND_OFFSETS = [
    0,
    0,
    1,
    10,
    11,
    59,
    60,
    299,
    300,
    1800,
    2100,
    3599,
    3600,
    3901,
    5701,
    SECONDS_PER_DAY - 1,
]
PATHS = [
    "/",
    "/item/7",
    "/item/8",
    "/pay",
    "/pay/done",
    "/é",
    "/\U0001f600",
    "/\uffee",
    "/7/8/",
]
QUERY_STRINGS = ["", "", "", "?", "?q=a+b&q=a%20b", "?&x&=1&y=%E8%A8%98=%"]
IP_ADDRESSES = ["10.0.0.1"] * 6 + [
    "10.0.0.2",
    "10.0.1.3",
    "10.0.0.04",
    "999.1",
    "10.2.0.256",
]
ACTIONS = ["view_item", "add_to_basket", "start_payment", "confirm_order", "", "再注文"]

ACCESS_KEYS = ["logs/edge/access.log"] * 4 + [
    "logs/2025-03-03/web 1/ACCESS+%.log",
    "logs/app/access.log",
]
APP_KEYS = ["logs/2025-03-03/n1/app.log"] * 2 + [
    "logs/記録/wrapper.log",
    "logs/unlisted-app.log",
]
BROKEN_KEYS = ["logs/broken-access.log", "logs/broken-app.log"]
OTHER_KEYS = [
    "logs/system.log",
    "old/access.log",
    "logs/empty-access.log",
    "logs/empty-app.log",
    "top",
    "a//b/",
]

MALFORMED_LINES = [
    "",
    " \r",
    "not a log line",
    "{'level': 'INFO'}",
    '{"level": "INFO",}',
    '{"level": "INFO"} x',
]
SPARSE_EVENTS = [
    "{}",
    '{"level": null, "action": false, "duration_ms": true}',
    '{"level": "ERROR", "error": {}}',
]


def _random_time_offset(draw: random.Random) -> int:
    return draw.choice(DAY_OFFSETS) * SECONDS_PER_DAY + draw.choice(SECOND_OFFSETS)


def _random_access_line(draw: random.Random) -> str:
    return access_line(
        _random_time_offset(draw) if draw.random() < 0.97 else "-",
        url=draw.choice(PATHS) + draw.choice(QUERY_STRINGS),
        status=draw.choice([200, 200, 302, 404, 401, 500, 503, "5", "0503"]),
        rt=draw.choice(["0", "0.2", ".3", "1", "1.001", "59.", "0.0005"]),
        ip=draw.choice(IP_ADDRESSES),
        method=draw.choice(["GET", "GET", "POST", "get"]),
        size=draw.choice([0, 17, 2**33, 10**23]),
        referer=draw.choice(
            ["-", "", *(f"https://shop.example{path}?from=x" for path in PATHS[::2])]
        ),
    )


def _event(draw: random.Random) -> str:
    if draw.random() < 0.05:
        return draw.choice(SPARSE_EVENTS)
    return app_line(
        _random_time_offset(draw) + draw.choice([0, 0, 0.000001, 0.5]),
        action=draw.choice(ACTIONS),
        level=draw.choice(["INFO", "INFO", "WARNING", "ERROR", "ERROR", "error"]),
        user_id=draw.choice(["robot"] * 4 + [None, 7, "", f"u{draw.randrange(30)}"]),
        session_id=draw.choice(
            [
                "endless",
                "endless",
                None,
                f"s{draw.randrange(25)}",
                f"s{draw.randrange(25)}",
            ]
        ),
        message=f"step {draw.randrange(99)} done",
        duration_ms=draw.choice([0, 5, 12.25, -3, 0.005]),
        metadata={
            "ip": draw.choice([*IP_ADDRESSES, None]),
            "endpoint": draw.choice([*PATHS[:3], None]),
        },
        error={
            "type": draw.choice(["GatewayTimeout", "", None, 4]),
            "message": draw.choice(['row 12\t"x"', None]),
        },
    )


def _generate_lines(draw: random.Random, key: str, count: int) -> list[str]:
    make_line = _random_access_line if "access" in key.lower() else _event
    lines = [
        make_line(draw) if draw.random() < 0.95 else draw.choice(MALFORMED_LINES)
        for _ in range(count)
    ]
    return [line + draw.choice(["", "", "\r"]) for line in lines + lines[: count // 10]]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows of each store table, keyed by table name."""
    draw = random.Random(1)
    files: dict[str, list[str]] = {}
    for key in ACCESS_KEYS + APP_KEYS + BROKEN_KEYS + OTHER_KEYS[:2]:
        files.setdefault(key, []).extend(_generate_lines(draw, key, 300))
    files["logs/edge/access.log"] += [
        access_line(4 * SECONDS_PER_DAY + 7200, "/pay", 403, ip="10.9.9.9")
    ] * 12
    files["logs/edge/access.log"] += [
        access_line(n, f"/probe-{n}", 404, ip="10.8.8.8") for n in range(10)
    ]
    files["logs/edge/access.log"] += [
        access_line(ip="2001:db8::1"),
        access_line(size="-", rt="-"),
    ]
    files["logs/broken-access.log"][100:100] = [
        access_line(rt="1.2.3"),
        access_line(rt="."),
    ]
    files["logs/broken-app.log"][50:50] = [
        '{"duration_ms": "7"}',
        "42",
        '{"level": "ERROR", "error": null}',
    ]
    files["logs/resent/access.log"] = files["logs/app/access.log"][:40]
    files["logs/front-app.log"] = _generate_lines(draw, "access", 20)

    listed_keys = sorted({*files, *OTHER_KEYS} - {"logs/unlisted-app.log"})
    listing = [
        (key, draw.randrange(1000), at(draw.choice([0, 8, 8, 30]) * SECONDS_PER_DAY))
        for key in listed_keys
    ]

    def make_content(key: str) -> bytes | None:
        text = (
            draw.choice(["", "\ufeff", " \u3000\n"])
            + "\n".join(_generate_lines(draw, key, 10))
            + "\r\n"
        )
        return draw.choice(
            [text.encode()] * 5
            + [None, b"", b"\xff" + text.encode(), text.encode() + b"42"]
        )

    def make_message_body() -> str | None:
        keys = [
            quote_plus(key, safe="/")
            for key in draw.choices(
                [*listed_keys, "logs/gone-app.log"], k=draw.randrange(5)
            )
        ]
        buckets = [{"name": "raw"}] * 9 + [{"name": 1}]
        records = [
            {"s3": {"bucket": draw.choice(buckets), "object": {"key": key}}}
            for key in keys
        ]
        text = json.dumps(
            {"Records": records + draw.choice([[], [], [None, {"s3": 1}]])}
        )
        return draw.choice(
            [text] * 8 + [None, text[:-1], text + " x", '{"Records": {}}']
        )

    messages = [
        (message_id, at(_random_time_offset(draw)), make_message_body())
        for message_id in range(60)
    ]
    return {
        "log_lines": [
            (key, 2**32 - 999 + 7 * n, line)
            for key, lines in files.items()
            for n, line in enumerate(lines)
        ],
        "log_files": listing,
        "log_uploads": [
            (n, key, at(draw.randrange(6) / 2), make_content(key))
            for n, key in enumerate(listed_keys * 4)
        ],
        "upload_notifications": messages + draw.sample(messages, 15),
        "seen_files": [
            (key, draw.choice([size, size, None, -1]), time, at(0))
            for key, size, time in listing[2:]
        ]
        * 2,
    }


def write(folder: Path, rows: dict[str, list[tuple]], part_name: str = "all") -> None:
    """Add one Parquet file to each of the given tables."""
    types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "binary": pa.binary(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    for name, table_rows in rows.items():
        schema = pa.schema(
            [
                (column, types[dtype])
                for column, dtype in map(str.split, SCHEMAS[name].split(","))
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{name}.parquet" / f"{part_name}.parquet")
