"""A small dataset with a high proportion of edge cases.

All data is synthetic, including the chat texts and the deliberately malformed CSV lines and JSON
bodies. Values are sampled from short lists, so ties, duplicates, gaps and nulls are frequent.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from casewire.sources.feed import UPDATE_KINDS
from casewire.sources.snapshot_files import REQUIRED_HEADERS

LAST_DAY = date(2021, 3, 4)
COUNTRIES = [
    "US",
    "Uganda",
    "us ",
    "NA",
    'Q"land',
    "A➨B",
    "Two\nLines",
    "#1, Zone",
    " Pad ",
]
COUNTRIES += ["Île", "ÎLE", "Ａ", "😀", "Old Name", "New Name", "Unknown", ""]
CHATS = [1, 2, 3, 404, 500, 600, 700, -1001234567890, 2**63 - 1, -(2**63)]
TEXTS = [
    "/start",
    "/TOP@bot 5",
    " /top",
    "/",
    "/stop",
    "/country US",
    "/country  Île ",
    None,
]
TEXTS += [
    "/country ",
    "/country Nowhere",
    "/ñ",
    "a\n/b",
    'say "hi" \\ 😀',
    "",
    "/a_1-b",
]
BROKEN_BODIES = [
    None,
    "",
    " \n\t",
    "<html>",
    "5",
    "null",
    "{}",
    '[{"result":[]}]',
    '{"result":{}}',
]
BROKEN_BODIES += [
    '{"result":null}',
    '{"result":"[]"}',
    '{"result":[]} x',
    "{'result':[]}",
]
BROKEN_BODIES += [
    '{"result":[]}{"result":[]}',
    '{"result":[{"message":{"chat":{"id":9}}}]',
]


def generate_edge_case_tables(seed):
    """Generate records for every table, keyed by table name."""
    rng = random.Random(seed)
    areas = [_random_area(rng, i) for i in range(45)]
    return {
        "areas": areas[:38],
        "countries": [
            ("US", "US", "West"),
            ("Île", "Île", None),
            ("îLE ", "Isle", "East"),
            ("Old Name", "New Name", "East"),
            ("New Name", "New Name", "Unknown"),
        ],
        "case_snapshots": [row for area in areas for row in _random_history(rng, area)],
        "snapshot_lines": _random_snapshot_lines(rng, areas),
        "poll_responses": _random_poll_responses(rng),
        "subscribers": [
            (chat_id,) for chat_id in (1, 2, 2, None, None, 3, 600, 999, -(2**63))
        ],
        "update_log": _with_duplicates(
            rng, [_random_update(rng, i) for i in range(500)]
        ),
        "outbox": _with_duplicates(rng, _random_outbox(rng)),
        "send_attempts": _with_duplicates(
            rng, [_random_send_attempt(rng, i) for i in range(120)]
        ),
    }


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _with_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 3)
    rng.shuffle(records)
    return records


def _random_area(rng, index):
    lat, long_ = rng.choice(
        [(10, 179.95), (10, -179.95), (89.95, 0), (89.95, 170), (0, 0), (95, 0)]
    )
    jitter = rng.choice([0, 0.08])
    country = COUNTRIES[index % len(COUNTRIES)]
    return {
        "combined_key": f"{rng.choice(['Añ', 'an ', 'B😀'])}{index}, {country}",
        "country_region": country,
        "province_state": rng.choice([None, "North", "Unknown", ""]),
        "lat": _maybe_null(rng, lat + rng.uniform(-jitter, jitter)),
        "long_": long_ + rng.uniform(-jitter, jitter),
        "population": rng.choice([None, 0, -5, 1000, 1000, 2000, 4000, 10**6]),
    }


def _random_history(rng, area):
    increments = rng.choice([[0] * 12 + [1], [0, 1, 2], [1, 2, 3, 5, 5, 8, 60, -4]])
    confirmed = rng.choice([0, 0, 7])
    for days_back in range(rng.choice([3, 45, 45]), -1, -1):
        confirmed += rng.choice(increments)
        for copy_index in range(
            rng.choice([0] + [1] * 15 + [2, 3]) if days_back != 30 else 0
        ):
            misspelt_key = (
                rng.choice(["x", "xy", "xyz", " "]) + area["combined_key"].upper()
            )
            yield {
                "report_date": LAST_DAY - timedelta(days_back),
                "combined_key": rng.choice(
                    [area["combined_key"]] * 40 + [None, misspelt_key]
                ),
                "country_region": rng.choice(
                    [area["country_region"]] * 40 + [None, "US"]
                ),
                "province_state": area["province_state"],
                "last_update": rng.choice(
                    [
                        "2021-03-04 21:05:09",
                        "2021-03-14T02:30:00",
                        "3/4/21 1:05",
                        "12/31/99 23:59",
                    ]
                    + [
                        "2021-02-30 00:00:00",
                        "2/29/21 0:00",
                        "3/4/21 24:00",
                        "2021-03-04",
                        None,
                    ]
                ),
                "confirmed": _maybe_null(
                    rng, confirmed + copy_index * rng.choice([0, 1]), 0.02
                ),
                "deaths": _maybe_null(rng, confirmed // 4, 0.02),
                "recovered": _maybe_null(rng, confirmed // 2),
                "active": _maybe_null(rng, rng.choice([0, 0, 0, -1])),
            }


def _format_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def _random_snapshot_lines(rng, areas):
    valid_header_paths = [
        "a/03-04-2021.csv",
        "b c+%41/03-04-2021.csv",
        "../_x/03-03-2021.csv",
    ]
    valid_header_paths += [
        "02-02-2021.csv",
        "a/03-06-2021.csv",
        "a/02-30-2021.csv",
        "a/x03-04-2021.csv",
    ]
    valid_header_paths += [
        "данные/министерство-здравоохранения/ежедневные-отчёты/03-05-2021.csv",
        "я" * 300,
    ]
    invalid_header_paths = ["b/03-06-2021.csv", "b/02-20-2021.csv"]
    counts = [
        "1",
        "2",
        "3",
        "5",
        "8",
        "42.0",
        "-3",
        "007",
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
    ] * 6
    counts += ["1.5", "1e3", " 4", "+4", "4.", "nan", "9" * 19, "٣"]
    doubles = ["1.5", "-2", "1e2", ".5", "", "NaN", "N/A", "1d", "0x1p3", "north"]
    records = [("c/03-07-2021.csv", 1, "no,header"), ("c/03-08-2021.csv", 0, "")]
    records += [
        ("c/03-09-2021.csv", 0, '"FIPS,Admin2'),
        ("c/_notes", 0, "a,,b"),
        ("d/", 0, "x"),
    ]
    records += [("c/02-21-2021.csv", 0, ",".join(REQUIRED_HEADERS))]
    for path in valid_header_paths + invalid_header_paths:
        headers = [*REQUIRED_HEADERS[path in invalid_header_paths :], "Notes", "Deaths"]
        rng.shuffle(headers)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = [rng.choice(["", "\ufeff"]) + _format_csv_line(headers, quoting)]
        for area in rng.choices(areas, k=60):
            fields = [
                (
                    rng.choice(counts)
                    if header in REQUIRED_HEADERS[7:11]
                    else (
                        area[header.lower()]
                        if header in ("Combined_Key", "Country_Region")
                        else rng.choice(doubles)
                    )
                )
                for header in headers
            ]
            line = _format_csv_line(fields[: rng.choice([99] * 9 + [9])], quoting)
            lines.append(
                rng.choice([line] * 20 + ["", " ", line + ",", line + ',"cut'])
            )
        records += [(path, line_number, line) for line_number, line in enumerate(lines)]
    return records


def _random_feed_entry(rng):
    chat_id = rng.choice(
        [*CHATS, "404", "-7", "007", "", "@x", " 5", 2**63, 5.0, True, None, [1]]
    )
    payload = {
        "reply_to_message": {"chat": {"id": 31337}},
        "chat": rng.choice([{"id": chat_id}] * 8 + [{}, 5, None, [{"id": 8}]]),
        "text": rng.choice(TEXTS),
        "date": rng.choice([1614902400, 10**18, "today"]),
    }
    entry = {
        "update_id": rng.choice(
            [rng.randrange(480, 560)] * 8 + ["9001", 9002.5, None, 2**64]
        )
    }
    for kind in rng.choices(
        ["message"] * 6 + [*UPDATE_KINDS, "poll"], k=rng.choice([1, 1, 2])
    ):
        entry[kind] = rng.choice([payload] * 9 + [{}, None, "text", [payload]])
    return rng.choice([entry] * 20 + [None, 5, "junk", [], json.dumps(entry)])


def _random_poll_responses(rng):
    bodies = [
        json.dumps(
            {
                "result": [_random_feed_entry(rng) for _ in range(rng.randrange(9))],
                "ok": True,
            },
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(50)
    ]
    return [
        (response_id, datetime(2021, 3, 5, rng.randrange(3)), body)
        for response_id, body in enumerate(bodies + BROKEN_BODIES, start=-3)
    ]


def _random_timestamp(rng):
    """Sample in half-hour steps, so many gaps equal a threshold or exceed it by one microsecond."""
    start = datetime(2021, 3, 14, 1) - timedelta(days=rng.choice([0, 1, 2, 9, 16, 20]))
    return start + timedelta(
        minutes=30 * rng.randrange(6), microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_update(rng, update_id):
    return {
        "update_id": update_id,
        "kind": rng.choice(
            ["message"] * 4 + ["my_chat_member", "Message", *UPDATE_KINDS]
        ),
        "chat_id": _maybe_null(rng, rng.choice([1] * 5 + CHATS)),
        "sender_id": _maybe_null(rng, rng.choice(CHATS)),
        "sent_at": _maybe_null(rng, _random_timestamp(rng)),
        "text": rng.choice(TEXTS),
        "member_status": rng.choice(
            ["member", "member", "kicked", "left", "Kicked", None]
        ),
        "migrate_to_chat_id": _maybe_null(rng, rng.choice([*CHATS, 12]), 0.97),
    }


def _random_outbox(rng):
    return [
        (
            LAST_DAY - timedelta(days_back),
            chat_id,
            rng.choice(["a b*~➨", "%7E+&=\n😀", "", "100%"]),
        )
        for days_back in range(6)
        for chat_id in rng.sample(CHATS, 8)
    ]


def _random_send_attempt(rng, attempt_id):
    return {
        "attempt_id": attempt_id,
        "report_date": LAST_DAY - timedelta(rng.randrange(1, 8)),
        "chat_id": rng.choice(CHATS),
        "sent_at": _random_timestamp(rng),
        "http_status": rng.choice([200, 200, 200, 400, 403, 429, 500, None]),
        "latency_ms": _maybe_null(rng, rng.randrange(1000)),
    }
