"""Small edge-case feeds. All names, addresses and malformed lines are synthetic.

The feeds are skewed, with one hot key holding a third of the rows. Timestamps cluster around window
boundaries and time limits, and the data includes late, early and duplicate rows as well as nulls.
"""

import datetime
import random

from tests.support import T0, T0_MS

BEHAVIOR_SHARES = {"pv": 65, "cart": 12, "fav": 5, "buy": 12, "PV": 2, " pv": 2, "": 2}
URLS = [
    "/a",
    "/A",
    "/a/",
    "//a//b",
    "/a/b?x=1",
    "/a/b#top",
    "/a/b/c",
    "?only=query",
    "no-slash",
    "",
    "/caf\u00e9",
    "/cafe\u0301",
    "/\uff5e",
    "/\U0001f600",
    "/100%s",
    "/s.css",
    "/s.JS?v=2",
    "/s.css/",
    "/s.j\u017f",
    "/x?f=.png",
    "/" + "long/" * 40,
]
BROKEN_SHOP_LINES = [
    "",
    "user_id,item_id,category_id,behavior,ts",
    "1,2,3,pv",
    "1;2;3;pv;4",
    ",,,,",
    "1,2,3,pv,",
    " 1,2,3,pv,4",
    "1,2,3,pv,4 ",
    "1,2,3,pv,4\r",
    "1,2.0,3,pv,4",
    "1e3,2,3,pv,4",
    '"1",2,3,pv,4',
    "\uff11,2,3,pv,4",
    "+,2,3,pv,4",
    "1,2,2147483648,pv,4",
    "9223372036854775808,2,3,pv,4",
    "1,2,3,pv,-1",
    "1,2,3,pv,10000000000",
    "1,2,3,pv,9223372036854775807",
]
ODD_SHOP_LINES = [
    f"+7,-0,-2147483648,pv,{T0}",
    f"007,{'0' * 30}1,3,pv,+{T0},extra,",
    "1,2,3,,0",
    "-9223372036854775808,9223372036854775807,3,pv,0",
    "1,2,3,pv,9999999999",
]
BROKEN_LOG_LINES = [
    "",
    "# comment",
    "h - - 01/01/2030:00:00:00 +0000 GET",
    "h - - 01/01/2030:00:00:00 +0000 GET ",
    "h - -  01/01/2024:00:00:00 +0000 GET /a",
    "h\t-\t-\t01/01/2024:00:00:00\t+0000\tGET\t/a",
    *[
        f"h - - {time} +0000 GET /a"
        for time in (
            "29/02/2023:00:00:00",
            "31/04/2024:00:00:00",
            "00/01/2024:00:00:00",
            "01/01/2024:24:00:00",
            "01/01/2024:00:00:60",
            "1/1/2024:00:00:00",
            "01/Jan/2024:00:00:00",
            "01/01/24:00:00:00",
        )
    ],
]
ODD_LOG_LINES = [
    "   01/01/2024:00:00:30   /a",
    "h - - 31/12/1969:23:59:59 +0000 GET /a extra ",
    "h - - 10/10/1582:00:00:00 +0000 GET /a",
    "h - - 12/03/2023:02:30:00 +0000 GET /a",
]
ZONES = ["+0000"] * 5 + ["-0330", "+1800", "-1801", "+0060", "UTC", "+05", "+01:0", ""]


def generate_feeds(seed):
    """Generate the rows of every feed in arrival order."""
    rng = random.Random(seed)
    shop_events = _generate_shop_events(rng)
    web_requests = _generate_web_requests(rng)
    shop_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in shop_events
    ]
    log_lines = [_format_log_line(rng, *row) for row in web_requests if None not in row]
    hours = [T0_MS + 3_600_000 * hour for hour in (1, 1, 1, 2, 3, 25)] + [None]
    user_lists = [None, [], [None], [1, 1, 2], [2, 3, None], list(range(40))]
    view_counts = [None, 0, 5, 7]
    updates = [
        (
            _sometimes_null(rng, rng.choice(URLS[:14])),
            _sometimes_null(rng, T0_MS + rng.choice([0, 0, 5000, 5250, 3_600_000])),
            _sometimes_null(rng, rng.randint(-1, 6)),
            rng.choice([0, 0, 1, 2, 5, 2**40, rng.randrange(40)]),
        )
        for _ in range(300)
    ]
    visitor_sets = [
        (rng.choice(hours), rng.randrange(10), rng.choice(user_lists))
        for _ in range(30)
    ]
    partial_counts = [
        (rng.choice(hours), rng.randrange(2), rng.choice(view_counts))
        for _ in range(200)
    ]
    return {
        "behavior_events": _assign_arrival_numbers(rng, shop_events),
        "access_events": _assign_arrival_numbers(rng, web_requests),
        "behavior_lines": _generate_lines(
            rng, shop_lines, BROKEN_SHOP_LINES + ODD_SHOP_LINES
        ),
        "access_lines": _generate_lines(
            rng, log_lines, BROKEN_LOG_LINES + ODD_LOG_LINES
        ),
        "url_count_updates": _with_duplicates(
            rng, _assign_arrival_numbers(rng, updates)
        ),
        "visitor_sets": _with_duplicates(
            rng,
            _assign_arrival_numbers(rng, [(T0_MS, 0, None), (0, 0, []), *visitor_sets]),
        ),
        "view_count_partials": _with_duplicates(
            rng, _assign_arrival_numbers(rng, partial_counts)
        ),
        "server_requests": _assign_arrival_numbers(rng, _generate_server_requests(rng)),
    }


def _generate_shop_events(rng):
    rows, now = [], T0 - 7200
    for _ in range(900):
        now += rng.choices([0, 300, 1800, 3600, 86_400 * 3], [850, 100, 25, 18, 7])[0]
        ts = (
            now
            + rng.choices(
                [0, 1, -1, 150, -300, -3600, -90_000], [50, 10, 10, 15, 8, 5, 2]
            )[0]
        )
        item_id = _choose_skewed(rng, 1, range(-2, 14))
        behavior = rng.choices(list(BEHAVIOR_SHARES), list(BEHAVIOR_SHARES.values()))
        row = (
            _choose_skewed(rng, 7, range(12)),
            item_id,
            item_id % 3 + rng.choice([0, 0, 9]),
            *behavior,
            ts,
        )
        rows.append(tuple(_sometimes_null(rng, value) for value in row))
    rows += [(3, 2, 1, "pv", -1), (3, 4, 1, "pv", 0), (None, None, None, "pv", 86_400)]
    return _with_duplicates(rng, rows)


def _generate_web_requests(rng):
    rows, now = [("10.0.0.1", "-", None, "GET", "/")], T0_MS - 120_000
    delays = [
        0,
        1,
        999,
        1000,
        5998,
        5999,
        6000,
        30_000,
        65_998,
        65_999,
        66_000,
        660_999,
        661_000,
    ]
    for _ in range(900):
        now += rng.choices([0, 5000, 60_000, 1_800_000], [930, 55, 10, 5])[0]
        time_ms = (
            now + rng.choice([0, 0, 998, 999, 1000]) - rng.choice([0] * 20 + delays)
        )
        ip = _choose_skewed(
            rng, "10.0.0.1", [f"10.0.0.{host}" for host in range(2, 12)] + ["", "::1"]
        )
        method = rng.choices(["GET", "POST", "get"], [85, 10, 5])[0]
        row = (
            ip,
            rng.choice(["-"] * 30 + ["", "ann"]),
            time_ms,
            method,
            _choose_skewed(rng, "/", URLS),
        )
        rows.append(tuple(_sometimes_null(rng, value) for value in row))
    logins = [(f"chain{(index + 1) // 2}", f"chain{index // 2}") for index in range(40)]
    logins += [("gateway", f"guest{index}") for index in range(21)]
    logins += [("office", f"guest{index}") for index in range(15, 35)]
    rows += [(ip, user, now, "POST", "/login") for ip, user in logins]
    rows += [
        ("10.0.1.1", "-", now + step, "GET", "/" + "d" * step) for step in range(9)
    ]
    rows += [("10.0.1.2", "-", now, "GET", page) for page in ("/island", "/shore")]
    return _with_duplicates(rng, rows)


def _generate_server_requests(rng):
    """Generate requests from servers with staggered starts; one lags and one stalls temporarily."""
    time_offsets_ms = {"fast": 5000, "edge": 1001, "level": 1000, "slow": -9000}
    rows, now = [], T0_MS
    for index in range(900):
        now += rng.choices([0, 1, 1000], [8, 1, 1])[0]
        server = _choose_skewed(rng, 0, range(2 + index // 250))
        ip = _choose_skewed(
            rng, "home", [*time_offsets_ms, *[f"10.0.0.{host}" for host in range(16)]]
        )
        time_ms = (
            now + time_offsets_ms.get(ip, 0) - 20_000 * (server == 3 and index < 650)
        )
        if server != 1 or not 280 < index < 420:
            rows.append(
                tuple(
                    _sometimes_null(rng, v) for v in (server, ip, time_ms, "GET", "/")
                )
            )
    return _with_duplicates(rng, rows)


def _format_log_line(rng, ip, user, time_ms, method, url):
    timestamp = datetime.datetime.fromtimestamp(time_ms // 1000, datetime.timezone.utc)
    return f"{ip} {user} - {timestamp:%d/%m/%Y:%H:%M:%S} {rng.choice(ZONES)} {method} {url}"


def _choose_skewed(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _sometimes_null(rng, value):
    return None if rng.random() < 0.02 else value


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 20)


def _generate_lines(rng, base_lines, edge_case_lines):
    lines = list(base_lines)
    for line in edge_case_lines + edge_case_lines[:3]:
        lines.insert(rng.randrange(len(lines) + 1), line)
    return _assign_arrival_numbers(rng, [(line,) for line in lines])


def _assign_arrival_numbers(rng, rows):
    numbered_rows, arrival_number = [], -50
    for row in rows:
        arrival_number += rng.choice([1, 1, 3, 2**50])
        numbered_rows.append((arrival_number, *row))
    return numbered_rows
