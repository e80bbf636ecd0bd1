"""Small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed.

Low-cardinality origins and names, and timestamps within a microsecond of a five-minute grid, make lookups
collide and fall exactly on window, session and lateness boundaries.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random
from typing import Any

from tests.support import timestamp_at, make_log_line, lookup, format_tai64n

HANDLINGS = [
    "normal",
    "normal",
    "normal",
    "allowed",
    "blocked",
    "Blocked",
    "nxdomain",
    "refused",
    "domaintagging",
    "url-proxy",
    "url-proxy",
    "url-proxy-https",
    "phish",
    "-",
    "",
    None,
]
CATEGORIES = [
    [],
    [],
    [1, 2],
    [2, 1],
    [1, 2, 1],
    [151],
    [None, 151],
    [None],
    [7, None],
    None,
]
NAMES = [
    "a.example.",
    "a.example.",
    "A.Example",
    "www.a.example.",
    "b.test.",
    "x,b.test.",
    "a,b,",
    "a, b",
    "a.b. ",
    "..",
    ".",
    "",
    ",",
    ",.",
    "\ta.example\r\n",
    "a.example.\n",
    "in\nside.test",
    "x,\rb.test",
    "\u00a0b.test",
    "ÜBER.test.",
    "İ.test",
    "a..test",
    '"quoted".test',
    "\0nul.test",
    "😀.test.",
    "long." * 900 + "test",
    None,
]
ORIGINS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, -3, 2**40, 2**63 - 1, 404, None]
ORIGIN_TEXTS = [
    "1",
    "1",
    "01",
    " 2 ",
    "\t3\n",
    "+4",
    "5",
    "6",
    "7",
    "-0",
    "-3",
    str(2**40),
    str(2**63 - 1),
    str(2**63),
    "1.0",
    "1e0",
    "\x011",
    "１",
    "",
    "pending",
    None,
]
ORGS = [
    "10",
    "10",
    "010",
    "+10",
    " 10",
    "20",
    "30",
    "40",
    "50",
    "60",
    "70",
    "80",
    "-7",
    "x",
    "2147483648",
    "99",
    "",
    None,
]
LABELS = [
    "laptop",
    "laptop",
    " spaced ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "pipe|pipe",
    "two\nlines",
    "cr\rlf\r\n",
    "😀 büro",
    "1,1,1,x,53",
    "\0",
    "",
    None,
]
MASKS = [
    "0",
    "1",
    "3",
    "1d",
    "1D",
    "001d",
    "16",
    f"{1 << 151:x}",
    f"{3 << 151:x}",
    f"{5 << 151:x}",
    f"00{5 << 151:X}",
    f"{1 << 300 | 1 << 151:x}",
    "0x1d",
    "-1d",
    "+1d",
    "-",
    "",
    "１",
]
TENANT_MAP = [
    (3, "010", "first", "wins"),
    (5, "10", "acme", "east"),
    (8, "10", "acme", "east"),
    (9, "20", "a/b=c", "007"),
    (10, "30", "a/b=c", "7"),
    (11, "40", "a/b=c", "7"),
    (20, "50", None, "..*{x}[y]"),
    (21, "60", "", None),
    (22, "70", "first_failed", "wins"),
    (23, "80", "all", "_ü %41\n"),
    (24, "-7", "null", ""),
    (40, "11", "idle", "idle"),
]
# Two organisations swap routes, one leaves a shared device, one joins another's, and two are no longer listed.
NEXT_TENANT_MAP = [
    (2, "+10", "a/b=c", "007"),
    (3, "20", "first", "wins"),
    (4, "20", "overridden", "line"),
    (5, "30", "a/b=c", "7"),
    (6, "40", "new", None),
    (7, "60", "all", "_ü %41\n"),
    (8, "70", "first_failed", "wins"),
    (9, "-7", "", ""),
]


def tables(seed: int, valid_tenant_map: bool = True) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    invalid_tenant_rows = [
        (1, "x", "never", "used"),
        (50, None, "never", "used"),
        (51, " 10", "never", "used"),
    ]
    identities = _identities(rng, 90)
    single_org_identities = [
        (ORGS[origin % len(ORGS)], str(origin), "seen in records only", "9")
        for origin in range(500, 512)
    ]
    identity_changes = [("20", "8", "moved", "9"), ("10", "404", "new", None)]
    return {
        "dns_logs": _lookups(rng) + _generate_boundary_lookups(rng),
        "dns_log_lines": _generate_log_lines(rng),
        "origin_records": _generate_origin_records(rng),
        "identities": [
            *identities,
            *single_org_identities,
            ("99", "8", "not subscribed", "9"),
        ],
        "identities_next": [*identities[15:], *_identities(rng, 20), *identity_changes],
        "org_tenants": _shuffled(
            rng, TENANT_MAP + ([] if valid_tenant_map else invalid_tenant_rows)
        ),
        "org_tenants_next": NEXT_TENANT_MAP + invalid_tenant_rows,
        "excluded_orgs": [("30",), ("30",), ("10 ",), ("020",), ("",), (None,)],
        "origin_ranks": [(36, 5), (34, 5), (9, -1), (1, 7), (41, 0)],
    }


def _shuffled(rng: Random, rows: list) -> list:
    return rng.sample(rows, len(rows))


def _identities(rng: Random, count: int) -> list[tuple]:
    origin_types = ["9", "1", "09", "legacy", "", None]
    rows = [
        tuple(map(rng.choice, (ORGS, ORIGIN_TEXTS, LABELS, origin_types)))
        for _ in range(count)
    ]
    return rows + rows[:6]


def _generate_timestamps(rng: Random) -> dict[str, Any]:
    batch_hour = timestamp_at(
        hours=rng.choice([0, 1, 6, 7, 24, 25, 30, 48, 49, 74, 75, 95, 96, 97, 120])
    )
    minutes = rng.choice([0, 0, 5, 10, 30, 35, 55]) - 60 * rng.choice(
        [0] * 10 + [1, 6, 6, 24, 24, 48, -72]
    )
    ts = batch_hour + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    return {"ts": ts if rng.random() > 0.06 else None, "batch_hour": batch_hour}


def _lookups(rng: Random) -> list[dict]:
    rows = [
        lookup(
            rng.choice(NAMES if rng.random() < 0.5 else NAMES[:5]),
            rng.choice(ORIGINS),
            handling=rng.choice(HANDLINGS),
            categories=rng.choice(CATEGORIES),
            client_ip=rng.choice(["10.0.0.1", "10.0.0.2", "", None]),
            qtype=rng.choice([1, 16, None]),
            resolver=rng.choice(["edge", "", None]),
            **_generate_timestamps(rng),
        )
        for _ in range(2500)
    ]
    redelivered = [
        {**row, "batch_hour": _generate_timestamps(rng)["batch_hour"]}
        for row in rows[:400]
    ]
    return [
        *rows,
        *rows[:60],
        *redelivered,
        lookup(
            "old.test",
            ts=timestamp_at(days=-20000, microseconds=1),
            batch_hour=timestamp_at(),
        ),
    ]


def _generate_boundary_lookups(rng: Random) -> list[dict]:
    """Generate rows on both sides of the beaconing, tunnelling, burst, lookalike, campaign and inactivity thresholds."""
    rows = []
    for index in range(60):
        period = rng.choice([29, 30, 30, 60])
        elapsed = 0.0
        jitter_factors = [1] * 12 + [0.9, 1.1, 0.9 - 1e-7, 1.1 + 1e-7, 0.01, 0, 3]
        for _ in range(rng.randint(10, 16)):
            elapsed += period * rng.choice(jitter_factors)
            rows.append(
                lookup(
                    f"t{index}.timer.test",
                    5,
                    ts=timestamp_at(hours=24, seconds=elapsed),
                )
            )
    for origin, host_count, width in [(1, 20, 29), (2, 19, 40), (3, 25, 28)]:
        rows += [
            lookup(f"{host:😀>{width}}.out.test", origin, qtype=16)
            for host in range(host_count)
        ]
    for _ in range(900):
        name = f"gone{rng.randrange(30)}.test"
        rows.append(lookup(name, 6, handling="nxdomain", **_generate_timestamps(rng)))
    for _ in range(700):
        name = "".join(rng.choices("ab😀", k=rng.randint(1, 6)))
        rows.append(lookup(name, rng.choice(ORIGINS), ts=timestamp_at(hours=49)))
    for _ in range(260):
        victim = 1 if rng.random() < 0.2 else rng.randrange(100, 190)
        rows.append(
            lookup(
                f"bad{rng.randrange(100)}.test",
                victim,
                handling="malware",
                ts=timestamp_at(hours=75),
            )
        )
    return rows + [
        lookup("alone.test", None, ts=timestamp_at(hours=hour))
        for hour in (15, 16, 130)
    ]


def _generate_log_lines(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        timestamps = _generate_timestamps(rng)
        valid_ts = format_tai64n(timestamps["ts"] or timestamps["batch_hour"])
        edge_case_timestamps = [
            valid_ts.upper(),
            valid_ts[:12],
            valid_ts[:9],
            "@400000007fffffff",
            "@4000000080000000",
            "@40000000zz",
            "",
        ]
        fields = (
            rng.choice([valid_ts] * 20 + edge_case_timestamps),
            rng.choice(HANDLINGS) or "",
            (rng.choice(ORIGIN_TEXTS) or "").replace("\n", ""),
            (rng.choice(NAMES if rng.random() < 0.5 else NAMES[:2]) or "").replace(
                "\n", ""
            ),
            rng.choice(MASKS),
        )
        line = make_log_line(*fields)
        rows.append(
            (
                rng.choice([line] * 15 + ["", " ", line[:70], f"{line} more fields"]),
                timestamps["batch_hour"],
            )
        )
    return rows + rows[:30]


def _generate_origin_records(rng: Random) -> list[dict]:
    origin_types = [
        36,
        34,
        9,
        11,
        7,
        5,
        19,
        24,
        3,
        15,
        28,
        30,
        21,
        13,
        32,
        1,
        17,
        22,
        26,
    ]

    def generate_entry() -> dict | None:
        candidates = [
            rng.choice(ORIGIN_TEXTS),
            f"o{rng.randrange(300)}",
            str(rng.randrange(500, 518)),
        ]
        origin = rng.choice(candidates)
        origin_type = rng.choice([36, 34, 9, 1] * 4 + [22, 41, None])
        return (
            {"origin_id": origin, "origin_type": origin_type}
            if rng.random() > 0.03
            else None
        )

    origin_lists = [
        [generate_entry() for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 5]))]
        for _ in range(300)
    ]
    ranked_origins = [
        {"origin_id": f"rung{origin_type}", "origin_type": origin_type}
        for origin_type in origin_types
    ]
    origin_lists += [
        None,
        *origin_lists[:20],
        *([*pair] for pair in zip(ranked_origins, ranked_origins[1:])),
    ]
    return [
        {
            "record_id": 3 * index,
            "ts": _generate_timestamps(rng)["ts"],
            "handling": rng.choice(HANDLINGS),
            "categories": rng.choice(CATEGORIES),
            "qname": rng.choice(NAMES),
            "origins": origins,
        }
        for index, origins in enumerate(origin_lists)
    ]
