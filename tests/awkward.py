"""Small edge-case input tables with many ties, boundary values and unusual inputs.

All data is synthetic, including the attack strings and the malformed lines.
"""

import gzip
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from footfall.functions.times import DAY, HOUR
from footfall.sources.tables import SCHEMAS
from tests.support import make_arrow_table, timestamp_at, format_log_line, make_request

SITE = "https://www.shop.example"
HOT_HOST = "192.0.2.10"

# The last two hosts sort in opposite orders by code point and by UTF-16 code unit.
_HOSTS = (
    "192.0.2.1 192.0.2.001 192.0.2.255 10.0.0.256 0.0.0.0 255.255.255.255 1.2.3 2001:db8::1 "
    "Host.Example host.example \uff5e \U0001f600"
).split()
_AGENTS = (
    "Browser/1",
    "browser/1",
    "Browser/1 ",
    "C++Bot (x.y)",
    "\u212aelvin",
    "É agent",
)
_PAGES = (
    "/ /a /a/ /b /products/1 /products/2 /cart /checkout /\uff5e /\U0001f600".split()
)
_OTHER_URLS = (
    "",
    *"? /?a=1&a=2&b /a?x==y&&=z /A //a /a/b/c a/b * /i.JPG /i.png?v=1 /i.jpg/ /x.tar.gz".split(),
    *"/api/7/0123456789abcdef /api/0123456789abcde /login /login?next=/ /logins".split(),
    *"/search?q=Red++Shoes+ /search?x=1&q=%C3%A9&q=2 /search?q=%zz /search?q=%ff%2B".split(),
    *"/%252e%252e%252f /%25252e%25252e/ /?q=UNION+select%00 /%3Cscript%80%".split(),
)
_REFERRERS = (
    "-",
    "",
    "not a url",
    "http://",
    "HTTP://Other.Example:80?x=/y",
    "http://other.example/p#f",
    "ftp://WWW.SHOP.EXAMPLE:8080/a?x",
    SITE,
    *(SITE + page for page in _PAGES),
)
_STATUSES = (200,) * 12 + (
    304,
    304,
    301,
    404,
    404,
    0,
    99,
    199,
    399,
    400,
    401,
    403,
    500,
    599,
    600,
)
_RESPONSE_SIZES = (0, 10, 10, 20, 500, -5, 5_000_000_000, None)
# Gaps between requests, in seconds, on both sides of every report threshold.
_REQUEST_GAPS = (0, 0, 0, 1, 1, 2, 3, 59, 60, 300, 301, 600, 601, 1799, 1800, 1801)
_DELAYS = (0, 0, 0, 1, 1, 5, -300, -301, HOUR, HOUR + 0.5, 7 * DAY, 7 * DAY + 1)
_DAY_OFFSETS = (-8, -7, -1, 0, 1, 6, 7, 8, 14, 15, 27)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    lines = list(_generate_access_log_rows(rng))
    return {
        "access_log": lines,
        "request_archive": [
            tuple(row.values()) for row in _generate_requests(rng, "old")
        ],
        "log_files": list(
            _generate_uploads(rng, [text for *_, text in lines if text is not None])
        ),
        "site_pages": [
            (path, rng.choice(("shop", "help", None)))
            for path in (*_PAGES, *_PAGES, "/unseen")
        ],
        "host_labels": [
            (
                i,
                rng.choice(_HOSTS),
                rng.choice((True, False, None)),
                timestamp_at(i % 3),
            )
            for i in range(40)
        ],
        "ip_ranges": [
            (1, 0xC0000200, 0xC00002FF, "net"),
            (2, 0xC0000200, 0xC00002FF, "same net"),
            (3, 0xC0000201, 0xC0000201, "one"),
            (4, 0xC000020A, 0xC0000209, "reversed"),
            (5, None, 0xC000020A, "open"),
            (6, -(1 << 63), (1 << 63) - 1, "everything"),
            (7, 0xC00002F0, 0xC0000310, None),
        ],
        "agent_rules": [
            (1, 5, "BROWSER", "Browser", False),
            (2, 5, "/1", "Loses the tie", True),
            (3, 1, "1 ", "Padded", True),
            (4, 2, "c++bot (", "Bot", True),
            (5, 0, "x_y", "No wildcard", True),
            (6, 0, "kelvin", "Not folded", True),
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_requests(rng: Random, prefix: str) -> list[dict]:
    rows = [
        *_generate_browsing_requests(rng, HOT_HOST, _AGENTS[0], -HOUR, 900),
        *_generate_incidents(rng, prefix),
    ]
    for _ in range(80):
        start = rng.choice(_DAY_OFFSETS) * DAY - rng.choice(_REQUEST_GAPS)
        rows += _generate_browsing_requests(
            rng, rng.choice(_HOSTS), rng.choice(_AGENTS), start, 15
        )
    for years in (-57, -130, 70):
        rows += _generate_browsing_requests(
            rng, _HOSTS[0], _AGENTS[0], years * 365 * DAY, 10
        )
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_browsing_requests(
    rng: Random, ip: str, agent: str, offset: int, count: int
) -> Iterator[dict]:
    for _ in range(count):
        offset += rng.choice(_REQUEST_GAPS)
        yield make_request(
            offset if rng.random() < 0.97 else None,
            rng.choice(_PAGES if rng.random() < 0.7 else _OTHER_URLS),
            rng.choice(_STATUSES),
            ip=ip,
            method=rng.choice(("GET",) * 8 + ("POST", "get")),
            protocol=rng.choice(("HTTP/1.1", "")),
            referrer=rng.choice(_REFERRERS),
            user_agent=agent,
            size=rng.choice(_RESPONSE_SIZES),
        )


def _generate_incidents(rng: Random, prefix: str) -> Iterator[dict]:
    """Simulate brute-force logins, scans, an outage, a traffic spike, a new 404 and redirects."""
    offset = 2 * DAY - 500
    for _ in range(200):
        offset += rng.choice((0, 1, 30, 60, 100, 200, 300, 300) * 2 + (301,))
        status = rng.choice((401, 401, 401, 403, 403, 500, 302))
        yield make_request(offset, "/login", status, ip="198.51.100.1", method="POST")
    for host in range(25):
        for path in (
            "/everyone",
            f"/{prefix}-{host}",
            f"/{prefix}-{host + (host % 8 > 0)}",
        ):
            yield make_request(3 * DAY + host, path, 404, ip=f"203.0.113.{host}")
    for i in range(22):
        yield make_request(
            4 * DAY - 10 + i, f"/{prefix}-scan-{i}?x", 404, ip="198.51.100.2"
        )
    for i in range(70):
        status = rng.choice((500, 503, 200))
        yield make_request(
            5 * DAY + (i - 30) * 150, "/b", status, ip=rng.choice(_HOSTS[:3])
        )
    for i in range(90):
        yield make_request(10 * DAY - 45 + i, "/gone", 200 if i < 85 else 404)
    for i, path in enumerate(("/r1", "/r2", "/r3", "/r4")):
        yield make_request(11 * DAY + 2 * i, path, 301, ip="198.51.100.3")


def _generate_access_log_rows(rng: Random) -> Iterator[tuple]:
    texts = []
    for i, row in enumerate(_generate_requests(rng, "new")):
        text = format_log_line(
            row | {"size": {None: "12.5", 0: "-"}.get(row["size"], row["size"])}
        )
        malformed = (
            None,
            "",
            " \t",
            text[:40],
            text + " ",
            text + "\n",
            text.rsplit(' "', 2)[0],
        )
        texts.append(rng.choice(malformed) if rng.random() < 0.03 else text)
        is_recent = row["timestamp"] and row["timestamp"].year == 2026
        offset = (
            (row["timestamp"] - timestamp_at(0)).total_seconds() if is_recent else i
        )
        offset += rng.choice(_DELAYS)
        line_id = 3 * i - 50
        server = rng.choice(("web-1", "web-1", "WEB-1", None))
        yield from [(line_id, server, timestamp_at(offset), texts[-1])] * rng.choice(
            (1,) * 20 + (2,)
        )
        if rng.random() < 0.08:
            resent_text = rng.choice((texts[-1], texts[-1], rng.choice(texts)))
            yield line_id, "web-2", timestamp_at(
                offset + rng.choice((1, 20 * DAY))
            ), resent_text


def _generate_uploads(rng: Random, texts: list[str]) -> Iterator[tuple]:
    names = (
        "a.log",
        "A.log",
        "a.log.gz",
        "b.log.gz",
        "c/d.log",
        "e f.log",
        "_draft",
        ".hidden",
    )
    for upload_id in range(-2, 30):
        newline = rng.choice(("\n", "\r\n", "\r"))
        text = newline.join(rng.sample(texts, rng.choice((0, 1, 20))))
        content = (
            rng.choice(("", "\ufeff")) + text + rng.choice(("", newline))
        ).encode()
        payload = rng.choice((content, content, gzip.compress(content), None))
        yield upload_id, rng.choice(names), timestamp_at(
            rng.randrange(4) * HOUR
        ), payload
