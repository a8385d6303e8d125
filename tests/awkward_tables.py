"""Generators for a small synthetic test dataset with skewed keys and edge-case rows."""

import math
import random

from tests.support import day, make_timestamp, write_tables

HOT = "TOQZU"
NUM_DAYS = 330
SKEWED_DAY = 230
LONG_NAME = "LONG UNIT\\WARRANT " * 25
EDGE_CASE_NAMES = [
    "",
    " AAA",
    "aaa",
    "AAA_v1",
    'Q "W", CL A',
    "5% A.B",
    "ÉCU",
    "Ｚ",
    "𝐙",
    "back\\",
    LONG_NAME,
]
NAMES = [HOT, "AAA", "BBB", "CCC", "FLAT", "VOID", "ZZZ", *EDGE_CASE_NAMES]
HEADER = "date,open,high,low,close,volume,name"

# Deliberately malformed and edge-case CSV lines, each paired with its expected parse status.
EDGE_CASE_LINES = [
    ("", "skipped"),
    (HEADER, "skipped"),
    ("2022-06-01,1,2,0.5,1.5,10,AAA", "accepted"),
    ('"2022-06-02","1","2","","NaN","","A ""B"", C"', "accepted"),
    ("2022-06-03,+1e2,-2.5E-1,.5,5.,+007, back\\ ", "accepted"),
    ("2024-02-29,,,,,NaN,NaN", "accepted"),
    ('2022-06-04,1,1,1,1,-9223372036854775808,""""', "accepted"),
    ('2022-06-05,1,1,1,1,1,"' + 'x""' * 4000 + '"', "accepted"),
    (" ", "shape"),
    ("2022-06-01,1,2,0.5,1.5,10", "shape"),
    ("2022-06-01,1,2,0.5,1.5,10,AAA,", "shape"),
    ('2022-06-01,1,2,0.5,1.5,10,"AAA', "shape"),
    ('2022-06-01,1,2,0.5,1.5,10,A"A', "shape"),
    ('2022-06-01,1,2,0.5,1.5,10,"A"A', "shape"),
    ('2022-06-01,1,2,0.5,1.5,10,"A\\"A"', "shape"),
    ('"2022-06-01",1,2,0.5,1.5,10,AAA' * 900, "shape"),
    (",1,2,0.5,1.5,10,AAA", "date"),
    (",,,,,,", "date"),
    ("2023-02-29,x,2,0.5,1.5,10,", "date"),
    ("01/06/2022,1,2,0.5,1.5,10,AAA", "date"),
    ("2022-6-1,1,2,0.5,1.5,10,AAA", "date"),
    ("0000-01-01,1,2,0.5,1.5,10,AAA", "date"),
    ("\N{BYTE ORDER MARK}2022-06-01,1,2,0.5,1.5,10,AAA", "date"),
    (HEADER.upper(), "date"),
    ("2022-06-01,$1,2,0.5,1.5,10,", "number"),
    ('2022-06-01,1,"1,204.50",0.5,1.5,10,AAA', "number"),
    ("2022-06-01, 1,2,0.5,1.5,10,AAA", "number"),
    ("2022-06-01,1,2,5d,1.5,10,AAA", "number"),
    ("2022-06-01,1,2,0.5,1e999,10,AAA", "number"),
    ("2022-06-01,1,2,0.5,Infinity,10,AAA", "number"),
    ("2022-06-01,1,2,0.5,1.5,10.0,AAA", "number"),
    ("2022-06-01,1,2,0.5,1.5,9223372036854775808,AAA", "number"),
    ("2022-06-01,1,2,0.5,1.5,10,", "name"),
    ('2022-06-01,1,2,0.5,1.5,10,""', "name"),
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    return write_tables(
        folder,
        price_bars=_generate_bars(rng),
        bar_updates=_generate_updates(rng),
        bar_lines=_generate_lines(rng),
        dashboard_requests=_generate_requests(rng),
        format_trials=_generate_trials(rng),
        saved_models=_generate_models(rng),
    )


def _generate_ohlcv(rng, price):
    """Generate OHLCV values around ``price``, occasionally injecting null, invalid or extreme values."""
    ohlc = [
        round(price + rng.uniform(low, high), 2)
        for low, high in ((-1, 1), (0, 2), (-2, 0), (0, 0))
    ]
    if rng.random() < 0.08:
        ohlc[rng.randrange(4)] = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
        )
    return [
        *ohlc,
        rng.choice([None, -1, 2**33]) if rng.random() < 0.02 else rng.randrange(10**6),
    ]


def _generate_history(rng, ticker, day_offsets):
    price, rows = rng.uniform(40, 160), []
    for index, day_offset in enumerate(day_offsets):
        # Slowly varying drift produces RSI episodes and trends that cross segment boundaries.
        price = max(5.0, price + rng.gauss(0.6 * math.sin(index / 40), 0.6))
        rows.append([day(day_offset), *_generate_ohlcv(rng, price), ticker])
    return rows


def _generate_bars(rng):
    hot_rows = _generate_history(
        rng,
        HOT,
        sorted([rng.randrange(NUM_DAYS) for _ in range(1500)] + [SKEWED_DAY] * 2500),
    )
    for row in hot_rows[700:1700]:
        row[4] = None
    for index, row in enumerate(hot_rows[1900:2900]):
        row[1:5] = [
            100 + index / 50 + shift
            for shift in (rng.random(), 1 + rng.random(), -rng.random(), 0)
        ]
    rows = hot_rows + [
        row
        for ticker in ("AAA", "BBB", "CCC", "ZZZ")
        for row in _generate_history(rng, ticker, range(NUM_DAYS))
    ]
    rows += [
        [day(day_offset), 7.1, 7.1, 7.1, 7.1, 0, "FLAT"] for day_offset in range(130)
    ]
    rows += [
        [day(day_offset), None, None, None, math.nan, None, "VOID"]
        for day_offset in range(3)
    ]
    rows += [
        row
        for ticker in EDGE_CASE_NAMES
        for row in _generate_history(
            rng, ticker, rng.sample(range(NUM_DAYS), rng.choice([1, 2, 9]))
        )
    ]
    rows += (
        _generate_history(rng, None, range(5))
        + _generate_history(rng, "AAA", [None] * 3)
        + _generate_history(rng, "UNDATED", [None])
    )
    rows += rng.sample(rows[4000:], 60)
    rows_with_ids = [(bar_id, *row) for bar_id, row in enumerate(rows, 1)]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_updates(rng):
    rows = []
    for update_id in range(1, 400):
        ticker = rng.choice([HOT, HOT, "AAA", "BBB", "NEW", "aaa", "", None])
        day_offset = rng.choice(
            [NUM_DAYS + rng.randrange(12)] * 6 + [rng.randrange(NUM_DAYS), None]
        )
        rows.append(
            (
                update_id,
                make_timestamp(11 * rng.randrange(9)),
                day(day_offset),
                *_generate_ohlcv(rng, 90),
                ticker,
            )
        )
    rows.append(
        (400, make_timestamp(0), day(SKEWED_DAY - 1), None, None, None, None, None, HOT)
    )
    # An update whose update_id collides with the bar_id of the bar it replaces.
    rows.append(
        (
            4000 + 2 * NUM_DAYS + 200,
            make_timestamp(0),
            day(199),
            50.0,
            51.0,
            49.0,
            50.0,
            5,
            "CCC",
        )
    )
    rows += rng.sample(rows, 40) + [rows[0]] * 200
    return rng.sample(rows, len(rows))


def _generate_lines(rng):
    regular_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in _generate_history(rng, "AAA", sorted(rng.choices(range(90), k=900)))
        + _generate_history(rng, "BBB", range(70))
    ]
    edge_case_lines = [line for line, _ in EDGE_CASE_LINES]
    lines_by_file = {
        "big.csv": [HEADER, *regular_lines[::2], *edge_case_lines],
        "späte daten 100%+1=x.csv": regular_lines[1::2],
        "_marked.csv": [
            line for line in edge_case_lines if line.startswith("\N{BYTE ORDER MARK}")
        ]
        + regular_lines[:1],
        "sub/only bad.csv": ["", "junk"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def _generate_requests(rng):
    search_terms = [
        None,
        "",
        "",
        "",
        "a",
        "AA",
        " ",
        "q",
        "toq",
        ".",
        "%",
        "_",
        "\\",
        "é",
        "𝐙",
        "[A]",
        "nothing",
    ]
    search_terms += [
        LONG_NAME[3:11],
        LONG_NAME[3:12].lower(),
        LONG_NAME[5:300],
        LONG_NAME + "X",
        LONG_NAME * 2,
    ]
    date_bounds = [
        None,
        *map(
            day, [-40, 0, 3, 29, 30, 61, 150, SKEWED_DAY, NUM_DAYS - 1, NUM_DAYS + 99]
        ),
    ]
    tickers = [None, "UNKNOWN", "UNDATED", HOT, HOT, *NAMES]
    rows = [
        (
            rng.choice(search_terms),
            rng.choice(tickers),
            rng.choice(date_bounds),
            rng.choice(date_bounds),
        )
        for _ in range(500)
    ]
    return [
        (request_id, make_timestamp(0), *row)
        for request_id, row in enumerate(rows + [("", "AAA", None, None)] * 250)
    ]


def _generate_trials(rng):
    durations = [None, math.nan, math.inf, 0.0, 0.1, 0.2, 0.3]
    rows = [
        (
            session,
            scale,
            file_format,
            rng.randint(1, 2),
            rng.randrange(9),
            *rng.choices(durations, k=2),
            rng.choice([None, 0, 9]),
        )
        for session in range(25)
        for scale in ("1x", "10x")
        for file_format in rng.choices(
            ["csv", "CSV", "parquet_none", "parquet_gzip"], k=rng.randint(1, 9)
        )
    ]
    return [
        (trial_id, *row) for trial_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def random_tree(rng, num_features, num_leaves):
    """Generate a decision tree as node tuples, root first. Splits are random, so some leaves may be unreachable."""
    nodes = [(None, None, None, None, rng.uniform(0, 40))]
    for _ in range(num_leaves - 1):
        leaf_index = rng.choice(
            [index for index, node in enumerate(nodes) if node[4] is not None]
        )
        nodes[leaf_index] = (
            rng.randrange(num_features),
            rng.uniform(20, 140),
            len(nodes),
            len(nodes) + 1,
            None,
        )
        nodes += [(None, None, None, None, rng.uniform(0, 40)) for _ in range(2)]
    return nodes


def _generate_models(rng):
    return [
        (1, None, 0.5, [0.1, 0.0, 0.0, 0.9, 1e-12, 0.0, 0.0, -0.01], None),
        (2, "rsi_14", 80.0, [0.1], [random_tree(rng, 1, 4)]),
        (
            4,
            " sma_20\nrsi_14\nopen\n",
            0.2,
            [0.3, 0.01, 0.7],
            [random_tree(rng, 3, num_leaves) for num_leaves in (1, 9, 32, 70)],
        ),
        (5, "close\ndaily_return", 0.0, [1.0, 0.0], None),
        (6, None, 0.0, [1.0], None),
    ]
