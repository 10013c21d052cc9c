"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic and much of it is deliberately corrupt. It covers ties, boundary timestamps, the daylight saving
gap, fractional seconds, subtly invalid formats, hot keys, skewed locations and malformed pages.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import page, write_data_dir

MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2023-02-30T10:15:00.000",
    "2024-05-01",
    "2024-05-01 10:00:00",
    " 2024-05-01T10:00:00",
    "2024-05-01T10:00:00\n",
    "2024-05-01T10:00:00Z",
    "2024-05-01T10:00:00.",
    "2024-05-01T10:00:00.1234567",
    "2024-05-01T24:00:00",
    "2024-05-01T23:59:60",
    "0000-05-01T10:00:00",
    "２０２４-05-01T10:00:00",
]
MALFORMED_NUMBERS = [
    "",
    "40,71",
    "+40.7",
    "4e1",
    ".5",
    "40.",
    " 40.7",
    "40.7\n",
    "NaN",
    "٤٠",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded ",
    "NULL",
    'a "b", c',
    "back\\slash\\",
    "two\r\nlines\n",
    "#",
    "é",
    "ｚ",
    "😀",
]
EXTREME_TIMESTAMPS = [
    "1900-01-01T00:00:00",
    "0001-01-01T00:00:30",
    "9999-12-31T23:59:59",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[null]",
    "[1]",
    "[[]]",
    "[{'a': 1}]",
    '[{"a": 1}',
    "[] x",
    "[],[]]",
    "<html>",
]

_ANCHOR_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 28),
    datetime(2024, 12, 22, 9),
    datetime(2024, 12, 28),
    datetime(2024, 12, 29, 9),
    datetime(2025, 2, 1),
    datetime(2025, 3, 16, 9),
    datetime(2025, 4, 15),
]
_TIME_OFFSETS = [
    timedelta(hours=hours)
    for hours in (0, 0, 0.01, 0.3, 0.7, 1, 1, 2, 6, 12, 24, 24 * 7, 24 * 30)
]
_TIME_JITTERS = [
    timedelta(microseconds=size) for size in (0, 0, 0, 0, 1, -1, 500_000, -20_000_000)
]


class _EdgeCaseGenerator(random.Random):
    def near(self, timestamp: datetime) -> datetime:
        return timestamp + self.choice(_TIME_OFFSETS) + self.choice(_TIME_JITTERS)

    def moment(self) -> datetime:
        if self.random() < 0.6:
            return self.near(self.choice(_ANCHOR_TIMESTAMPS))
        return datetime(2022, 1, 1) + timedelta(seconds=self.randrange(1_150 * 86_400))

    def mostly(self, typical_value, edge_cases: list):
        return typical_value if self.random() < 0.85 else self.choice(edge_cases)

    def key(self) -> str | None:
        return self.mostly(
            str(self.randrange(1_200)), [None, "", "007", "7 ", "hot", "hot", "hot"]
        )

    def coordinate(self, centre: float, limit: int) -> str | None:
        spread = self.choice([0, 0.001, 0.002, 0.03])
        boundary_values = [
            f"{centre:.3f}",
            f"{centre:.3f}0000000000001",
            "0",
            "-0.0",
            str(limit),
            f"-{limit}.000000000001",
        ]
        typical_value = f"{centre + self.uniform(-spread, spread):.7f}"
        return self.mostly(
            typical_value,
            [None, "4071", *boundary_values, *boundary_values, *MALFORMED_NUMBERS],
        )

    def request(self) -> dict:
        created = self.moment()
        edge_case_times = [*MALFORMED_TIMESTAMPS, *EXTREME_TIMESTAMPS, *[None] * 12]
        house_number = self.choice([1, self.randrange(40)])
        edge_case_boards = [
            None,
            "",
            "0 Unspecified",
            "Unspecified BRONX",
            "unspecified BRONX",
            "26 BRONX",
            "26 QUEENS",
        ]
        return {
            "unique_key": self.key(),
            "created_date": created,
            "closed_date": self.mostly(self.near(created).isoformat(), edge_case_times),
            "agency": self.mostly(
                self.choice(["AAA", "AAA", "BBB"]), [None, "", "aaa"]
            ),
            "agency_name": self.choice(EDGE_CASE_TEXTS),
            "complaint_type": self.mostly(
                self.choice(["Noise", "Noise", "Leak"]),
                [" noise", "ß", *EDGE_CASE_TEXTS],
            ),
            "descriptor": self.choice(EDGE_CASE_TEXTS),
            "location_type": None,
            "incident_zip": self.mostly(
                self.choice(["00101", "00102"]),
                [None, "00000", "00101\n", "0010", "00103"],
            ),
            "incident_address": self.mostly(
                f"{house_number} ELM ROW", ["1  elm row", *EDGE_CASE_TEXTS]
            ),
            "street_name": "ELM ROW",
            "borough": self.mostly(
                self.choice(["BRONX", "QUEENS"]),
                [None, "", "Unspecified", "QUEENS ", "Bronx"],
            ),
            "status": self.mostly(
                self.choice(["Open", "Closed"]), [None, "", "In Progress"]
            ),
            "resolution_action_updated_date": self.mostly(
                created.isoformat(timespec="milliseconds"), edge_case_times
            ),
            "community_board": self.mostly(
                f"0{self.randrange(1, 8)} BRONX", edge_case_boards
            ),
            "open_data_channel_type": self.choice(["PHONE", "ONLINE", None]),
            "latitude": self.coordinate(40.705, 90),
            "longitude": self.coordinate(-73.995, 180),
        }

    def as_delivered(self, request: dict) -> dict:
        return {
            **request,
            "created_date": self.mostly(
                request["created_date"].isoformat(), [None, *MALFORMED_TIMESTAMPS]
            ),
        }

    def another_version(self, existing_requests: list[dict]) -> dict:
        changes = dict(
            self.sample(sorted(self.request().items()), self.choice([0, 1, 6]))
        )
        return {**self.choice(existing_requests), **changes}

    def body(self, size: int) -> str | None:
        extra_fields = [
            {"Status": "x"},
            {"geo.code": {"a": [1]}},
            {"desk": None},
            {"latitude": 40.5},
            {"descriptor": [True]},
        ]
        records = (
            {**self.as_delivered(self.request()), **self.mostly({}, extra_fields)}
            for _ in range(size)
        )
        sparse_records = [
            {k: v for k, v in record.items() if v is not None or self.random() < 0.2}
            for record in records
        ]
        valid_json = json.dumps(sparse_records)
        malformed_json = [
            valid_json[:-1],
            f"{valid_json}]",
            f"{valid_json} x",
            f"{valid_json},{valid_json}",
            f"{valid_json},[]]",
        ]
        return self.mostly(
            valid_json, [*MALFORMED_BODIES, *malformed_json, f" {valid_json}\n"]
        )

    def pages(self) -> list[dict]:
        pages = []
        for fetch_id in range(40):
            start = self.choice(
                [date(2022, 1, 1), date(2024, 11, 28), date(2024, 12, 28)]
            )
            window = {
                "fetch_id": fetch_id,
                "window_start": start,
                "window_end": date(2025, 2, 1),
            }
            offset = 0
            for _ in range(self.choice([1, 2, 3, 6, 12])):
                size = self.choice([0, 1, 3, 3, 3, 3, 3, 4])
                for attempt in self.sample([1, 1, 2, 3, 4], self.choice([1, 2, 3])):
                    response = {
                        "attempt": attempt,
                        "http_status": self.mostly(200, [None, 503]),
                    }
                    pagination = {
                        "page_offset": self.mostly(offset, [offset + 1]),
                        "page_limit": 3,
                    }
                    pages.append(
                        page(0, self.body(size), **window, **pagination, **response)
                    )
                offset += size
        self.shuffle(pages)
        return [{**row, "page_id": page_id} for page_id, row in enumerate(pages)]

    def log_entry(self) -> dict:
        start = self.moment()
        end = start + timedelta(days=self.choice([-2, 0, 0.2, 1, 40, 400]))
        status = self.choice(["success", "empty", "failed", "Success"])
        return {
            "run_at": end,
            "batch_start": start,
            "batch_end": end,
            "records": 1,
            "seconds": 1.0,
            "status": status,
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    requests = [generator.request() for _ in range(1_000)]
    requests += [generator.another_version(requests) for _ in range(200)]
    arrival_ids = generator.sample(range(-99, 9_999), len(requests))
    lake = [
        {"arrival_id": arrival_id, **row}
        for arrival_id, row in zip(arrival_ids, requests, strict=True)
    ]

    versions = [generator.another_version(requests) for _ in range(150)] + [
        generator.request() for _ in range(150)
    ]
    versions += [generator.another_version(versions) for _ in range(200)]
    feed = [
        {
            "delivery_id": delivery_id,
            "fetched_at": generator.near(generator.choice(_ANCHOR_TIMESTAMPS[-5:])),
            **generator.as_delivered(row),
        }
        for delivery_id, row in zip(
            generator.sample(range(9_999), 500), versions, strict=True
        )
    ]
    return {
        "request_lake": lake,
        "request_archive": [
            {**row, "intake_desk": "North"} for row in generator.choices(requests, k=30)
        ],
        "request_feed": feed + generator.choices(feed, k=60),
        "api_pages": generator.pages(),
        "ingest_log": generator.choices(
            [generator.log_entry() for _ in range(30)], k=40
        ),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    return write_data_dir(data_dir, **generate_edge_case_tables(seed))
