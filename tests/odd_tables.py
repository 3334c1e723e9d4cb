"""Small edge-case tables covering data quality issues in real logs. All data, including corruption, is synthetic.

Traffic is concentrated around midnight and the Unix epoch, which are boundaries of the library's time blocks. The
data is skewed: one hot client and one hot host each account for a third of the traffic.
"""

import json
import random

from tests.support import to_utc_datetime, write_tables

DAY = 86_400
# 2025-11-05T00:00:00Z
MIDNIGHT = 1_762_300_800

CLIENTS = [f"10.1.7.{number}" for number in range(12)]
EDGE_CASE_CLIENTS = [
    None,
    "",
    "10.1.7.01",
    "10.1.7.1 ",
    "10.1.7.1\n",
    "10.1.7.256",
    "2001:db8::1",
    "255.255.255.255",
]
HOSTS = [f"h{number}.example" for number in range(14)]
EDGE_CASE_HOSTS = [
    None,
    "",
    "H0.example",
    "caf\xe9",
    "cafe\u0301",
    'a"b\\c',
    "\x1f\t",
    "\U0001f600",
    "\uff21",
    "x" * 5_000,
]
STATUSES = [
    "200",
    "200",
    "204",
    "299",
    "300",
    "400",
    "404",
    "404",
    "499",
    "500",
    "503",
    "599",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "-",
    "199.9",
    " 404 ",
    "4.04e2",
    "600",
    "2147483648",
    "NaN",
]
EDGE_CASE_REQUEST_TIMES = [
    None,
    "-",
    "0,25",
    "0.000",
    "-0.5",
    "4e-3",
    "3601.5",
    "86401",
    "1f",
    "Infinity",
]
EXTREME_TIMES = ["999999999999.9", "-999999999999.9"]


def _make_request(rng, second, **overrides):
    def sample_value(typical_values, edge_cases, skewed=False):
        draw = rng.random()
        return (
            rng.choice(edge_cases)
            if draw < 0.12
            else (
                typical_values[0]
                if skewed and draw < 0.45
                else rng.choice(typical_values)
            )
        )

    timestamps = [
        f"{second}.{rng.randrange(10**6):06}",
        str(second),
        f"{second}.9999999",
    ]
    return {
        "server": sample_value(["web-1", "web-2", "web-3"], [None, "", "WEB-1"]),
        "client_ip": sample_value(CLIENTS, EDGE_CASE_CLIENTS, skewed=True),
        "method": sample_value(["GET", "POST"], [None, "get"], skewed=True),
        "status": sample_value(STATUSES, EDGE_CASE_STATUSES),
        "request_time": sample_value(
            [f"{rng.lognormvariate(-1, 1):.3f}"], EDGE_CASE_REQUEST_TIMES
        ),
        "host": sample_value(HOSTS, EDGE_CASE_HOSTS, skewed=True),
        "country": sample_value(["XA", "XB"], [None, "", "xa"]),
        "@timestamp": sample_value(
            timestamps,
            [None, "", "1762300800000", "2025-11-05T00:00:00Z", f"{second * 10}e-1"],
        ),
        **overrides,
    }


def _make_traffic_spike(rng, center_sec):
    """Generate minutes of heavy traffic, with per-client and per-host bursts spaced near window boundaries."""
    requests = [
        (second := center_sec + rng.randrange(-100, 100), _make_request(rng, second))
        for _ in range(900)
    ]
    bursts = [
        (None, None, 39),
        ("", "", 40),
        ("10.9.0.1", "Ａ", 59),
        ("10.9.0.2", "\U0001f600", 60),
    ]
    for client, host, gap in bursts:
        for second in (center_sec - 20, center_sec - 20 + gap):
            overrides = {
                "client_ip": client,
                "host": host,
                "status": "429",
                "@timestamp": str(second),
            }
            requests += [
                (second, _make_request(rng, second, **overrides)) for _ in range(16)
            ]
    for edge_index in range(6):
        overrides = {
            "client_ip": f"10.7.0.{(edge_index + 1) // 2}",
            "host": HOSTS[edge_index // 2],
            "@timestamp": str(center_sec),
        }
        requests += [
            (center_sec, _make_request(rng, center_sec, **overrides)) for _ in range(11)
        ]
    return requests


def _make_access_records(rng):
    requests = [
        request
        for center_sec in (0, MIDNIGHT - 2 * DAY, MIDNIGHT - DAY)
        for _, request in _make_traffic_spike(rng, center_sec)
    ]
    requests += [
        _make_request(rng, MIDNIGHT - rng.randrange(-DAY // 2, 3 * DAY))
        for _ in range(1_500)
    ]
    for tick in range(40):
        second = MIDNIGHT - DAY + 600 * (tick - 20) + rng.randrange(2)
        requests.append(
            _make_request(
                rng,
                0,
                client_ip="10.8.0.1",
                host="timer.example",
                **{"@timestamp": str(second)},
            )
        )
    requests += [
        _make_request(rng, 0, status="304", **{"@timestamp": timestamp})
        for timestamp in EXTREME_TIMES
    ]
    return [
        {**record, "record_id": index, "ts_text": record["@timestamp"]}
        for index, record in enumerate(requests)
    ]


def _encode(rng, request):
    extra_fields = [
        {"path": "/ADMIN/x", "upstream": {"tries": 2}, "cached": None},
        {
            "path": ["admin"],
            "user_agent": "a Probe",
            "upstream": {"tries": "2"},
            "cached": True,
        },
        {
            "path": 7,
            "user_agent": "probes",
            "upstream": '{"tries": 3}',
            "Host": "other",
        },
        {"path": "/sysadmin", "upstream": {"tries": 1.5}, "": 0},
    ]
    value = json.dumps(
        {**request, **(rng.choice(extra_fields) if rng.random() < 0.2 else {})}
    ).encode()
    edge_case_payloads = [
        None,
        b"",
        b"  ",
        b"{}",
        b"null",
        b"plain text?",
        value[:-9],
        value + value,
        b"[" + value + b"]",
        value.replace(b'"', b"'"),
        value.replace(b".example", b"\xff.example"),
        value.replace(b"admin", b"\\u0061dmin").replace(b", ", b",\n "),
        value.replace(b'"200"', b"200"),
    ]
    return rng.choice(edge_case_payloads) if rng.random() < 0.1 else value


def _make_messages(rng):
    requests = _make_traffic_spike(rng, MIDNIGHT) + _make_traffic_spike(
        rng, MIDNIGHT + 400
    )
    requests += [
        (second := MIDNIGHT + rng.randrange(-1_700, 1_700), _make_request(rng, second))
        for _ in range(150)
    ]
    requests += [
        (MIDNIGHT, _make_request(rng, second))
        for second in (-61, 0, MIDNIGHT + 365 * DAY)
        for _ in range(3)
    ]
    requests += [
        (MIDNIGHT, _make_request(rng, 0, status="503", **{"@timestamp": timestamp}))
        for timestamp in EXTREME_TIMES
    ]
    lags = [0] * 20 + [-61, -60, 60, 61, 300, 301, 700]
    arrivals = sorted(
        (second + rng.choice(lags) + rng.choice([0, 0.5]), index)
        for index, (second, _) in enumerate(requests)
    )
    # The offsets cross a power of two, where the archive starts a new segment.
    offsets = {
        topic_partition: 2**24 - 150
        for topic_partition in [("access", 0), ("access", 1), ("Access", 0)]
    }
    messages = []
    for arrival, index in arrivals:
        value = _encode(rng, requests[index][1])
        for _ in range(rng.choice([1] * 15 + [2])):
            topic_partition = rng.choice(list(offsets))
            offsets[topic_partition] += rng.choice([1] * 40 + [2, 70_000])
            messages += [
                (
                    *topic_partition,
                    offsets[topic_partition],
                    to_utc_datetime(arrival),
                    value,
                )
            ] * rng.choice([1] * 15 + [3])
    return messages


def _make_archive(rng, messages):
    """Return documents that have expired from the topic, then its first half with gaps and truncated payloads."""
    expired_rows = [
        (
            topic,
            0,
            offset,
            to_utc_datetime(MIDNIGHT - 4_210 + offset / messages_per_sec),
            json.dumps(_make_request(rng, MIDNIGHT - 4_200)),
        )
        for topic, messages_per_sec in [("access", 2), ("retired", 20)]
        for offset in range(40)
    ]
    copied_rows = [
        (
            *metadata,
            value
            and value.decode(errors="replace")[: rng.choice([None] * 9 + [30])]
            or None,
        )
        for *metadata, value in dict.fromkeys(messages[: len(messages) // 2])
        if rng.random() < 0.9 and metadata[1] == 0
    ]
    return expired_rows + copied_rows


def _make_published_updates(rng):
    updates = []
    for offset in range(300):
        start = rng.choice(
            [
                "2025-10-13T23:59:00.000Z",
                "2025-10-14T00:00:00.000Z",
                "2025-02-30T00:00:00.000Z",
                "now",
            ]
        )
        key = rng.choice(
            [
                {"client_ip": "10.0.0.1"},
                {"host": ""},
                {"client_ip": None, "country": "XA"},
                {},
            ]
        )
        measure = rng.choice(
            [{"count": rng.randrange(99)}, {"avg(request_time)": rng.random()}, {}]
        )
        value = json.dumps(
            {
                "window": {"start": start, "end": "2025-10-14T00:01:00.000Z"},
                **key,
                **measure,
            }
        ).encode()
        value = rng.choice([value] * 12 + [None, value[:20], b"[]", b'{"window": 3}'])
        arrival = to_utc_datetime(MIDNIGHT + rng.randrange(4))
        updates += [
            (rng.choice(["a", "b"]), rng.randrange(2), offset, arrival, value)
        ] * rng.choice([1, 1, 2])
    return updates


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    messages = _make_messages(rng)
    archive = _make_archive(rng, messages)
    rng.shuffle(messages)
    limit_times = [
        None,
        *(to_utc_datetime(MIDNIGHT + shift) for shift in (-DAY, -20, 0.5, 400, DAY)),
    ]
    cidrs = ["0.0.0.0/0", "10.0.0.0/15", "10.1.7.99/24", "10.1.7.0/32"]
    cidrs += ["10.1.7.0/33", "10.1.7.0/08", "10.9.0.1", "::/0", None]
    label_times = [to_utc_datetime(MIDNIGHT + DAY * days) for days in range(3)]
    return write_tables(
        data_dir,
        access_records=_make_access_records(rng),
        log_messages=messages,
        archived_messages=archive,
        published_updates=_make_published_updates(rng),
        client_labels=[
            (
                rng.choice(CLIENTS + EDGE_CASE_CLIENTS),
                rng.choice(label_times),
                rng.choice([True, False, None]),
            )
            for _ in range(30)
        ],
        host_limits=[
            (
                rng.choice([*HOSTS[:2], "", None]),
                rng.choice(limit_times),
                rng.choice([None, -1, 0, 5, 40]),
            )
            for _ in range(25)
        ],
        network_ranges=[
            (
                rng.choice(cidrs),
                rng.choice(["b", "a", "\uff21", "\U0001f600", None]),
                rng.choice([True, False, None]),
            )
            for _ in range(40)
        ]
        + [("10.9.0.0/16", "strangers", False)],
    )
