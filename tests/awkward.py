"""Small test tables of edge-case rows.

All data here is synthetic, including the corrupted messages and the addresses.
"""

import random
from datetime import UTC, datetime, timedelta

# The minutes around this timestamp cross both a UTC day boundary and a week boundary.
MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)
SMALLEST_ID, GREATEST_ID = -(2**63), 2**63 - 1


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_anchor_tags(*targets) -> str:
    return " ".join(f'<a HREF="{target}.html">go on</a>' for target in targets)


def stored(name: str, body: str | None) -> tuple:
    return name, 7 + len(body or ""), at(0), body


def make_raw_request(
    request_id: int,
    path: str = "/0.html",
    *,
    method: str = "GET",
    second: float = 0.0015,
    fault: str | None = None,
    backend: int | None = 1,
    **headers: str | None,
) -> tuple:
    """Build a raw request row. A keyword such as ``client_IP`` sets the header ``X-client-IP``."""
    header_pairs = [
        (f"X-{name.replace('_', '-')}", value) for name, value in headers.items()
    ]
    nanos = [
        None if request_id % 7 == stage else request_id % 1000 * 137
        for stage in range(4)
    ]
    return (
        request_id,
        at(second),
        method,
        path,
        header_pairs,
        "192.0.2.1",
        backend,
        fault,
        *nanos,
    )


def make_log_row(
    row_id: int,
    country: str = "Arden",
    client_ip: str = "10.0.0.1",
    *,
    gender: str = "Male",
    age: str = "20-27",
    income: str = "low",
    is_banned: int = 0,
    path: str = "/0.html",
    second: float = 0,
) -> tuple:
    return (
        row_id,
        at(second),
        country,
        client_ip,
        gender,
        age,
        income,
        is_banned,
        "12:00",
        path,
    )


def _with_headers(row: tuple, headers: list | None) -> tuple:
    return *row[:4], headers, *row[5:]


SITE_OBJECTS = [
    stored("site/", ""),
    stored("site/old/", ""),
    stored("site/0.html", make_anchor_tags(1, 1, 9, 0, "07", "٣", 404)),
    stored(
        "site/1.html",
        make_anchor_tags(0, 2) + '<a href="3.html"> <A\n\u00a0HREF="3.HTML"> a a a',
    ),
    stored("site/2.html", make_anchor_tags(0)),
    stored("site/old/2.html", make_anchor_tags(10, 404, 404)),
    stored("site/0-drafts/1.html", make_anchor_tags(5)),
    stored("site/3.html", ""),
    stored("site/4.html", None),
    stored("site/5.html", " \r\n"),
    stored(
        "site/6.html",
        make_anchor_tags(6) + "<a HREF='1.html'> <a id=x HREF=\"1.html\">",
    ),
    stored("site/07.html", f"<!-- {make_anchor_tags(1)} -->"),
    stored("site/٣.html", make_anchor_tags(3)),
    stored("site/10.html", "Café &amp; don't a<br\n>b İi \u212aelvin <> x < y <z"),
    stored("site/11.html", make_anchor_tags(12, 404)),
    stored("site/12.html", make_anchor_tags(11)),
    stored(f"site/{'9' * 30}.html", "\ufeff🙂 " + make_anchor_tags(2)),
    stored("site/13.html\n", make_anchor_tags(0)),
    stored("site/14.HTML", make_anchor_tags(0)),
    stored("site/_a b+c%20:[*].html", make_anchor_tags(4)),
    stored("site/.html", "dot"),
    stored("site/é.html", "accent"),
    stored("site/folder.html/15.html", make_anchor_tags(15)),
    stored("site/photo.png", None),
    stored("site2/1.html", make_anchor_tags(0)),
    stored("1.html", make_anchor_tags(0)),
]

STAGED_FILES = [
    (path, at(-5), body)
    for path, body in {
        "0.html": make_anchor_tags(1, 20, 21) + "\r\né",
        "1.html": "",
        "2.html": make_anchor_tags(0),
        "4.html": make_anchor_tags(4),
        "20.html": make_anchor_tags(0) + '<a  href="404.html">',
        "020.html": make_anchor_tags(0),
        "_new 1%.html": make_anchor_tags(3),
        ".hidden.html": "",
        "drafts/11.html": make_anchor_tags(1),
        "12.html.bak": make_anchor_tags(1),
    }.items()
]

CRAWLED_PAGES = [
    (1, "HTTP://Example.org:80/a://b", "<p>One two</p> one TWO"),
    (2, "https://example.org:80?x", "one two three four five six seven"),
    (3, None, "no host here"),
    (4, "no scheme", "single"),
    (5, "http://empty.example#", None),
    (6, "http://empty.example", "123 <b>"),
]

FETCHES = [
    (
        1,
        at(9),
        "HTTP://A.example:80",
        '<A\u00a0HREF="x/y"> <a href="//b.example:81/"> <a href="">',
    ),
    (2, at(0), "http://a.example/#older", '<a href="https://c.example">'),
    (3, at(0), "http://a.example/x/./y", '<a href="https://c.example">'),
    (
        4,
        at(0),
        "http://a.example/x/y",
        '<a href="../../.."> <a href=".."> <a href="?absent">',
    ),
    (
        5,
        at(0),
        "http://b.example:81/",
        '<a href="HTTP://A.EXAMPLE/x/y#z"> <a href="mailto:x">',
    ),
    (6, at(0), "https://b.example/", '<a href="http://b.example:81">'),
    (7, at(0), "https://c.example:443/", None),
    (
        10,
        at(0),
        "http://d.example",
        '<a href="//[::1/"> <a href="//[::1]:8/"> <a href="//e:x">',
    ),
    (
        11,
        at(0),
        "http://d.example/2",
        '<a href="//e:"> <a href="//[::1]:8"> <a href="//[::1]:8#">',
    ),
    (8, at(0), "", '<a href="http://a.example">'),
    (9, at(0), "ftp://a.example/", '<a href="http://a.example">'),
]

_PATHS = [
    *[
        "/",
        "///",
        "",
        "/health",
        "/health/",
        "/healthz",
        "/a/1.html/",
        "/0.html?x=1",
        "/15.html",
    ],
    *[
        "/3.html",
        "/4.html",
        "/photo.png",
        "/404.html",
        "/old/",
        "/é.html",
        "/%C3%A9.html",
    ],
    *[
        "/?file=1.html",
        "/0.html?file=",
        "/?file&file=1.html",
        "/?%66ile=old%2F2.html",
        "/a+b",
    ],
    *[
        "/?File=1.html",
        "/?x=?&file=_a+b%2Bc%2520:[*].html",
        "/%2F",
        "/50%.html",
        "/%FF%E2%82",
    ],
    *["/" + "x" * 511, "/" + "x" * 512, "/" + "a/" * 300 + "0.html"],
]

RAW_REQUESTS = [
    *[
        make_raw_request(n, path, country="Arden", second=n - 9.9999)
        for n, path in enumerate(_PATHS)
    ],
    *[
        make_raw_request(100 + n, path, country="Iran", backend=n)
        for n, path in enumerate(_PATHS)
    ],
    *[make_raw_request(200, country="Cuba", client_IP="10.9.9.9")] * 40,
    make_raw_request(SMALLEST_ID, country="First", client_IP="10.7.7.7", second=99),
    make_raw_request(GREATEST_ID, country="Last", client_IP="10.7.7.7", second=-99),
    make_raw_request(201, method="get", country="Iran"),
    make_raw_request(202, "/health", method="POST", backend=None),
    make_raw_request(203, fault=""),
    make_raw_request(204, "/404.html", fault='time "out"\n'),
    make_raw_request(205, "/", fault="down"),
    make_raw_request(206, country="iran", client_IP=""),
    make_raw_request(207, country="Iran ", client_IP=None),
    make_raw_request(208, '/"\\\n🙂\u2028', country="Syria", client_IP="\0\t"),
    make_raw_request(
        209,
        gender="🙂" * 20,
        age="a" * 50,
        income=" ",
        time="t" * 20,
        client_IP="10.0.0.1",
    ),
    make_raw_request(210, gender="🙂" * 21, country="c" * 101, client_IP="10.8.8.8"),
    make_raw_request(211, country="Iraq", client_IP="1" * 46),
    make_raw_request(216, "/404.html", country="Sudan", second=-1_800_000_000.0004),
    _with_headers(make_raw_request(212), None),
    _with_headers(
        make_raw_request(213), [None, (None, "Iran"), ("X-COUNTRY", "Libya")]
    ),
    _with_headers(make_raw_request(214), [("x-country", None), ("X-country", "Iran")]),
    _with_headers(
        make_raw_request(215), [("X-country ", "Iran"), ("x-client-ip", "::1")]
    ),
]

BACKENDS = [
    (1, "projects/7/zones/a", "pod-1"),
    (2, "b", None),
    (3, None, ""),
    (4, "c/", "pod-4"),
]

REQUEST_LOG = [
    *[
        make_log_row(10 + n, second=n - 3, income=["low", "high"][n % 2])
        for n in range(12)
    ],
    make_log_row(-5, "Brill"),
    make_log_row(2**40, "arden", gender="MALE", age="", income="Low"),
    make_log_row(30, "Árden", gender="Mále", path="/site/6.html/"),
    make_log_row(
        31, "A\u0301rden", "10.0.0.2", gender="", path="/6.html", second=86_400
    ),
    make_log_row(32, "Arden ", "10.0.0.2", gender="Male ", income=" "),
    make_log_row(33, "Arden\u00a0", "10.0.0.2 ", gender="(unknown)", income="\u00a0"),
    make_log_row(34, "", "", gender="", income="\t"),
    make_log_row(35, "Brill", "", income=""),
    make_log_row(36, "Iran", "10.1.0.1", is_banned=1, path="/6.html"),
    make_log_row(37, "Iran", "10.1.0.1", is_banned=1, path="/é", second=-0.001),
    make_log_row(38, " IRÁN ", "10.1.0.1"),
    make_log_row(39, "Iran\t", "10.1.0.2"),
    make_log_row(40, "Brill", "999.0.0.01", is_banned=2, second=-90_000),
    make_log_row(41, "🙂", "1.2.3", path=""),
    make_log_row(42, "\uffff", "1.2.3.4\n"),
    make_log_row(43, "Brill", "1234567890.0.0.1"),
    make_log_row(44, "Brill", "١.2.3.4"),
    *[
        make_log_row(50 + n, "", "10.3.0.1", second=s)
        for n, s in enumerate([3600.001, 1800, 0, 3601])
    ],
]

ERROR_LOG = [
    (1, at(0), "/6.html", 403),
    (2, at(0), "/é", 403),
    (3, at(1), "/x/404.html/", 404),
    (4, at(2), "/404.html?x", 404),
    (5, at(3), "/404.html", 500),
    (6, at(4), "/", 400),
    (7, at(3 * 86_400), "/0.html", 403),
    (8, at(5), "/3.html", 418),
    *[(10 + n, at(n), f"/{n % 7}.php", 404) for n in range(10)],
]

IP_COUNTRY = [
    ("", "Cuba"),
    ("10.0.0.1", "ARDEN"),
    ("10.0.0.2", ""),
    ("10.1.0.2", " north koréa"),
    ("10.1.0.1", "Iran"),
    ("10.5.5.5", "Unseen"),
]

_PAYLOADS = [
    *[
        b"{}",
        b' \r\n\t{"country": ""}\n',
        b'{"Country": "Iran", "via": {"country": "x"}}',
    ],
    b'{"country": "Iran", "file_requested": "/6.html", "remote_addr": null}',
    b'{"country": "a", "country": "b", "remote_addr": "c", "remote_addr": null}',
    b'{"country": {"a": [1, true, null]}, "file_requested": 404, "remote_addr": 2.5}',
    b'{"country": "two\\nlines\\r", "file_requested": "\\/\\u00e9", "remote_addr": "\\\\x0a\\\\"}',
    b'{"c\\u006funtry": "%s \\ud83d\\ude42", "_seal": 1, "remote_addr": []}',
    *[
        b"",
        b" ",
        b"ping",
        b"{bad",
        b'{"a": 1,}',
        b"{'a': 1}",
        b"{} sent",
        b"{}{}",
        b"{},{}",
    ],
    *[
        b"{}]",
        b'{},{"_seal": ""}]',
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": "\t"}',
        b'{"a": "\\q"}',
    ],
    *[b"\xef\xbb\xbf{}", b'{"a": 1} // note', b'{"a": "', b"[", b"{}\x00"],
    *[b"null", b"[1]", b"[]", b"[{}]", b'"{}"', b'""', b"-1.5e3", b"true"],
    *[b'{"country": "\xe9\xff"}', b'"\xed\xa0\x80"'],
]

ALERT_MESSAGES = [
    (n, at(n * 900.000001 - 2000), payload) for n, payload in enumerate(_PAYLOADS)
]
ALERT_MESSAGES += ALERT_MESSAGES[2:12]
# This wall-clock time falls in the daylight saving gap of the test session's time zone.
ALERT_MESSAGES.append((99, datetime(2025, 3, 9, 2, 30, tzinfo=UTC), b"{}"))


def _make_probe_rows() -> list[tuple]:
    """Build probe runs with gaps often zero or within a microsecond of the 15-second threshold."""
    rng = random.Random(1)
    ids = iter(rng.sample(range(10_000), 600))
    rows = [
        (-1, -1, at(0), None, "/", None, None, "a", None),
        (-2, -2, at(5), at(4), "/", 200, 1, "ERRORS", None),
    ]
    for run_id, probe_count in enumerate([400, 100, 100]):
        second = -100.0
        for _ in range(probe_count):
            second += rng.choice([0, 0, 1, 1, 7, 14.999999, 15, 15.000001, 40])
            status = rng.choice([200, 200, 200, 404, 500, 503, None])
            zone = rng.choice(["a", "a", "b", "", None])
            ended_at = rng.choice([at(second + 0.25), None])
            rows.append(
                (next(ids), run_id, at(second), ended_at, "/", status, 1, zone, None)
            )
    return rows + rows[::9]


def _make_page_view_rows() -> list[tuple]:
    """Build client and gateway page views with gaps often zero or within 1 ms of 30 minutes."""
    rng = random.Random(2)
    ids = iter(rng.sample(range(-500, 500), 400))
    paths = ["/0.html", "/0.html", "/1.html", "/a/2.html/", "/3.html", "/404.html", ""]
    rows = []
    for client_ip in ["gateway", "10.0.0.1", "10.0.0.1 ", ""]:
        second = 0.0
        for _ in range(100):
            second += rng.choice(
                [0, 1, 1800, *[1800.001] * 2 * (client_ip != "gateway")]
            )
            is_banned = int(rng.random() < 0.1)
            rows.append(
                (next(ids), at(second), client_ip, is_banned, rng.choice(paths))
            )
    return rows


_LINKS = [
    *[
        ("http://a.test/", "https://B.TEST:8/x"),
        ("https://B.TEST:8/x", "http://a.test/"),
    ]
    * 3,
    *[("http://a.test/", f"http://{host}.test") for host in "aac"],
    *[
        ("http://c.test", "x://d.test?u=http://a.test"),
        ("http://d.test#", "http://c.test"),
    ],
    *[(f"http://{host}.test", "http://a.test/") for host in "cd"],
    *[
        (f"http://{src}.test", f"http://{dst}.test")
        for src, dst in ["eé", "ég", "ge", "gh"]
    ],
    *[
        ("http://a.test/", hostless_url)
        for hostless_url in (None, "", "mailto:a", "https:///lost")
    ],
    ("about:blank", "http://e.test"),
]

TABLES = {
    "site_objects": SITE_OBJECTS,
    "staged_files": STAGED_FILES,
    "pages": CRAWLED_PAGES,
    "crawled_pages": FETCHES,
    "raw_requests": RAW_REQUESTS,
    "backends": BACKENDS,
    "request_log": REQUEST_LOG,
    "error_log": ERROR_LOG,
    "ip_country": IP_COUNTRY,
    "alert_messages": ALERT_MESSAGES,
    "probe_results": _make_probe_rows(),
    "browse_log": _make_page_view_rows(),
    "crawl_links": [(link_id, *link, at(0)) for link_id, link in enumerate(_LINKS)],
}
