"""A small random dataset of edge cases: ties, nulls, boundaries, hot keys and malformed payloads.

All data is synthetic, including the corrupted text.
"""

from __future__ import annotations

import codecs
import json
import random
from datetime import datetime, timedelta

from postflow.schema import PIN_FIELDS, PLACEHOLDERS
from tests.building import parse_utc, make_payload, pin

FOLLOWER_COUNTS = [
    *[
        "0",
        "7",
        "7",
        "10k",
        "10k",
        "10K",
        "1.5k",
        "999",
        "1000",
        "3B",
        "2.5m",
        " 12 ",
        "12.",
        ".5k",
    ],
    *[
        "k",
        "1kk",
        "-5k",
        "+5",
        "1e3",
        "1,200",
        "",
        "12\n",
        "\t8",
        "１２",
        "9999999999B",
    ],
    PLACEHOLDERS["follower_count"],
]
CATEGORIES = [*["art"] * 6, *["food"] * 3, "Art", "art ", "", "café", "🌿", "ｚ"]
TAGS = [
    "a",
    "a",
    "B",
    " b ",
    "c",
    "d",
    "e",
    "f",
    "g",
    "",
    " ",
    "Ölmür",
    "🌿",
    "ｚ",
    "x\ty",
]
TEXTS = [
    "",
    "plain",
    'a "quote" \\ {brace}',
    "two\r\nlines",
    "sÖLMÜRs",
    *PLACEHOLDERS.values(),
]

_VALID_PAYLOAD = make_payload()

# Payloads that are not exactly one strictly valid UTF-8 JSON object.
UNDECODABLE_PAYLOADS = [
    b"",
    b" \n",
    b"null",
    b"7",
    b"[" + _VALID_PAYLOAD + b"]",
    _VALID_PAYLOAD[:-1],
    _VALID_PAYLOAD[:40],
    _VALID_PAYLOAD + b" junk",
    _VALID_PAYLOAD + b"}",
    _VALID_PAYLOAD + b"\n" + _VALID_PAYLOAD,
    _VALID_PAYLOAD[:-1] + b",}",
    _VALID_PAYLOAD.replace(b'"', b"'"),
    _VALID_PAYLOAD.replace(b"Rye", b"R\xffe"),
    _VALID_PAYLOAD.replace(b"Rye", b"R\ne"),
    _VALID_PAYLOAD.replace(b"Rye", b"R\\qe"),
    make_payload(aspect=float("nan")),
]

# Valid JSON objects with unusual formatting, keys or values.
DECODABLE_PAYLOADS = [
    b"{}",
    b" " + json.dumps(pin(), indent=2).encode() + b"\r\n",
    _VALID_PAYLOAD[:-1] + b', "category": "food"}',
    _VALID_PAYLOAD[:-1] + b', "title": null, "index": "2"}',
    _VALID_PAYLOAD[:-1] + b', "app": {"a": 1, "a": 2}}',
    _VALID_PAYLOAD.replace(b'"title"', b'"Title"'),
    make_payload(
        app={"index": 4, "title": "}"}, sizes=[1, 2], note=None, promoted=True
    ),
    make_payload(aspect=1, big=2**70, mixed=1),
    make_payload(aspect=0.5, big=1, mixed="1"),
    make_payload(
        category=5,
        tag_list=["a", "b"],
        title={"x": "é"},
        follower_count=1200,
        unique_id=3,
    ),
    *(
        make_payload(index=index)
        for index in ("12", "007", "-4", "", "１", 1.0, True, None, [1])
    ),
    *(make_payload(index=index) for index in (-4, 2**31, 2**63 - 1, 2**63, str(2**63))),
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.07):
        return None if self.random() < null_probability else value

    def profile(self) -> int | None:
        return self.maybe(self.choice([1, self.randint(1, 8), self.randint(1, 30)]))

    def pin_id(self) -> str:
        return self.choice(
            ["viral", "", "VIRAL", *(f"p{self.randint(1, 120)}" for _ in range(9))]
        )

    def near(self, *base_times: str, steps: int = 4) -> datetime:
        """Return a time within a microsecond of a half-hour boundary near one of ``base_times``."""
        half_hours = self.randint(-steps, steps)
        jitter_us = self.choice([0, 0, 1, -1])
        return parse_utc(self.choice(base_times)) + timedelta(
            minutes=30 * half_hours, microseconds=jitter_us
        )

    def long_ago(self) -> datetime:
        months = [
            "2023-11-01",
            "2024-01-01",
            "2024-02-01",
            "2024-07-01",
            "2024-10-01",
            "2024-12-01",
        ]
        return self.near(*months, "2024-01-08", "2024-01-28", "2025-01-01")

    def lately(self) -> datetime:
        return self.near("2024-12-31", "2025-01-01", "2025-01-02", "2025-01-04")

    def arrival(self, posted_at: datetime) -> datetime:
        """Return a randomly delayed arrival time, simulating a single three-hour outage."""
        expected_at = posted_at + timedelta(
            minutes=self.choice([0, 0, 15, 60, 90, 600])
        )
        outage_end = parse_utc("2025-01-02 02:00")
        return (
            outage_end
            if parse_utc("2025-01-01 23:00") < expected_at < outage_end
            else expected_at
        )

    def pin(self) -> dict:
        image_urls = [
            f"https://images.example/{self.randint(1, 400)}" for _ in range(12)
        ]
        return pin(
            category=self.choice(CATEGORIES),
            unique_id=self.pin_id(),
            title=self.choice(TEXTS),
            description=self.choice(TEXTS),
            follower_count=self.choice(
                FOLLOWER_COUNTS[: self.choice([4, len(FOLLOWER_COUNTS)])]
            ),
            tag_list=",".join(self.choices(TAGS, k=self.randint(0, 5))),
            is_image_or_video=self.choice(["image", "image", "video", "Video", ""]),
            image_src=self.choice(
                [*image_urls, "http://stock", "HTTP://x", "", "Image src error."]
            ),
            downloaded=self.choice([1, 1, 1, 0, 2]),
            save_location=self.choice(
                ["Local save in /a", "/a", "/Local save in bLocal save in ", ""]
            ),
        )

    def payloads(self, n: int) -> list[bytes]:
        valid = [
            json.dumps(self.pin(), ensure_ascii=i % 2 == 0).encode() for i in range(n)
        ]
        combined = [
            *valid,
            *UNDECODABLE_PAYLOADS,
            *DECODABLE_PAYLOADS,
            codecs.BOM_UTF8 + _VALID_PAYLOAD,
        ]
        return self.sample(combined, len(combined))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables. Messages are in offset order with out-of-order timestamps."""
    rng = _EdgeCaseGenerator(seed)
    requests = rng.with_copies(
        [
            {"received_at": rng.lately(), "profile_id": rng.profile(), "body": body}
            for body in [
                None,
                *(raw.decode(errors="replace") for raw in rng.payloads(120)),
            ]
        ]
    )
    messages = rng.with_copies(
        [
            {"timestamp": rng.lately(), "profile_id": rng.profile(), "value": value}
            for value in [None, *rng.payloads(300)]
        ]
    )
    events = rng.with_copies(
        [
            {name: rng.maybe(value) for name, value in fields.items()}
            | {"timestamp": rng.maybe(rng.long_ago()), "profile_id": rng.profile()}
            for fields in [dict.fromkeys(PIN_FIELDS), *(rng.pin() for _ in range(350))]
        ]
    )
    interactions = [
        {
            "interaction_id": i,
            "occurred_at": rng.maybe(rng.choice([rng.long_ago, rng.lately])()),
            "received_at": rng.lately(),
            "viewer_id": rng.profile(),
            "unique_id": rng.maybe(rng.choice(["viral", rng.pin_id()])),
            "profile_id": rng.profile(),
            "kind": rng.choice(
                ["view", "view", "click", "CLICK", "save", "share", " view", None]
            ),
        }
        for i in range(500)
    ]
    file_contents = [
        rng.choice([codecs.BOM_UTF8, b""]) + raw.removeprefix(codecs.BOM_UTF8)
        for raw in rng.payloads(40)
    ]
    tables = {
        "pin_requests": [{"request_id": i, **row} for i, row in enumerate(requests)],
        "pin_messages": [
            {"partition_id": rng.choice([0, 0, 0, 1, 5]), "msg_offset": 8000 + i, **row}
            for i, row in enumerate(messages)
        ],
        "pin_files": [
            {
                "file_name": f"data/data_{i}.json",
                "uploaded_at": rng.lately(),
                "content": content,
            }
            for i, content in enumerate(file_contents)
        ],
        "pin_events": [
            {"event_id": i, "archived_at": rng.long_ago(), **row}
            for i, row in enumerate(events)
        ],
        "pin_interactions": rng.with_copies(interactions),
        "user_profiles": [
            {
                "profile_id": i,
                "handle": f"user{i % 9}",
                "country": rng.choice(["NA", "DE", None]),
            }
            for i in range(2, 40)
        ],
    }
    tables["pin_deliveries"] = [
        {**row, "arrived_at": rng.arrival(row["timestamp"])}
        for row in tables["pin_messages"]
    ]
    return tables
