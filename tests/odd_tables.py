"""Small synthetic edge-case tables with many nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spyhop.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "customer": "c_custkey bigint, c_nationkey int, c_acctbal double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_quantity double, l_extendedprice double",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)

# Range boundaries, ISO week 53, a leap day, and New York DST gaps and overlaps.
_SIGNUP_TIMES = [
    None,
    datetime(2014, 7, 1),
    datetime(2016, 1, 1),
    datetime(2016, 2, 29, 12),
    datetime(2016, 10, 1) - TICK,
    datetime(2016, 10, 1),
    datetime(2016, 11, 6, 1, 30),
    datetime(2017, 2, 19, 2, 30),
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 10, 1) - TICK,
    datetime(2017, 10, 1),
    datetime(2018, 4, 1),
    datetime(2018, 5, 1) - TICK,
    datetime(2018, 5, 1),
    datetime(2018, 6, 1) - 175 * DAY,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]
_OFFSETS = [
    *(
        n * DAY + delta
        for n in (0, 1, 7, 21, 23, 28, 175)
        for delta in (-TICK, 0 * TICK)
    ),
    timedelta(seconds=1) - TICK,
    timedelta(minutes=45),
    *(timedelta(hours=hours) for hours in (5, 30, 31, 100, 200, 400, 2000)),
]
# Case, padding, NFC and NFD forms of one letter, and text that sorts differently in UTF-16.
_TEXTS = [
    *(None, "", " ", "web", "WEB", "web ", "unknown", "é", "é", "～", "📈"),
    *("it's", "back\\slash", 'a,"b"\nc', "{x}", "${y}", "x" * 40_000),
]
_MONEY_AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.01", "0.1", "4.99", "5", "25", "45", "50", "-5", "-45")),
]
_DOUBLES = [None, nan, inf, -inf, 0.0, -0.0, 0.1, 0.1, -1.7, 2.5, 99.99]
_SCORES = [
    None,
    nan,
    inf,
    -1.0,
    -0.0,
    0.0,
    0.1,
    0.1 + 0.2,
    0.3,
    0.5,
    0.7,
    1 / 3,
    1e-9,
    1.0,
    2.0,
]
_LABEL_LINES = [
    *(
        None,
        "",
        "   ",
        "\t",
        "user_id,reg_label,binaryclass_label,multiclass_label",
        ' "user_id" ',
    ),
    *(
        "1,2.5,1,2",
        "1,2.5,1,2",
        ' "7" , "-0.5" ,1.0,2.0',
        "8,,,",
        '9,"","",""',
        "007,3,0.0,0",
    ),
    *(
        "1,2,5,1,2",
        "1;2;1;2",
        "1,2,1",
        ",,,",
        "1,ten,1,2",
        "1,1e3,1,2",
        "1,2.,1,2",
        "1,2,2,2",
    ),
    *(
        "1,2,1,3",
        "1,2,1.00,2",
        '""1"",2,1,2',
        '",2,1,2',
        '" 1",2,1,2',
        "1,2,1,2\n",
        "-1,2,1,2",
    ),
    *(
        "9" * 18 + ",1,1,1",
        "9" * 19 + ",1,1,1",
        "٣,1,1,1",
        "1,0." + "3" * 5000 + ",0,0",
    ),
]


def write(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table as Parquet; any missing from `tables` is written with no rows."""
    for name in ALL_SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def to_arrow(name: str, rows: Sequence[Sequence]) -> pa.Table:
    columns = [column.split(" ") for column in re.split(r", ", ALL_SCHEMAS[name])]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def generate_tables(seed: int = 1, user_count: int = 160) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    flags = [None, True, False]
    signups = {
        user_id: pick(_SIGNUP_TIMES)
        for user_id in [-(2**63), 2**63 - 1, *range(-1, user_count - 3)]
    }
    user_ids = [
        None,
        10**6,
        *list(signups)[: user_count * 4 // 5],
        *[3] * (user_count // 2),
    ]
    signups |= {10**8: datetime.min, 10**8 + 1: datetime.max}

    def sample_user_and_times() -> tuple[int | None, datetime | None, datetime]:
        user_id = pick(user_ids)
        signup_time = signups.get(user_id) or datetime(2017, 1, 1)
        event_time = signup_time + pick(_OFFSETS)
        arrival_time = pick(
            [
                event_time,
                event_time + 40 * DAY,
                signup_time + 23 * DAY,
                datetime(2017, 3, 20),
            ]
        )
        return (
            user_id,
            None if rng.random() < 0.05 else event_time,
            pick([arrival_time, datetime(2017, 8, 1)]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    amounts = [*_MONEY_AMOUNTS, Decimal("12345678.91")]
    trades = [
        (
            n,
            *sample_user_and_times(),
            pick([None, 0, 1, 2, 3, 4]),
            pick(amounts),
            pick(_MONEY_AMOUNTS),
        )
        + (pick(_DOUBLES), pick(flags), pick(_TEXTS[:-1] * 9 + _TEXTS))
        for n in range(user_count * 10)
    ]
    event_types = [None, "", "app_open", "Tutorial_Done", "friend_invited "]
    event_types += ["tutorial_done", "identity_verified", "friend_invited"]
    events = [
        (
            n // 2,
            *sample_user_and_times(),
            pick(event_types),
            pick(_TEXTS[:5]),
            pick([None, 1, 2**31 - 1]),
        )
        + (pick(flags), pick([None, "a", "b"]))
        for n in range(user_count * 6)
    ]
    events += [(*e[:3], e[3] - DAY, *e[4:]) for e in events[::7]]
    events += [(*e[:-1], "other detail") for e in events[::11]]
    topics = ["clv_prediction", "clv_prediction", "clv_tier", "clv_amount", "CLV_TIER"]
    models = [
        "linear",
        "Linear",
        " padded ",
        "",
        'a,"b"\nc\\',
        "null",
        "two\r\nlines\r",
    ]
    dates = ["2016-12-31", "2017-01-01", "2017-05-01", "2017-5-1", ""]
    predictions = [
        (
            pick(topics),
            pick(dates),
            pick(models),
            pick(user_ids[1:]),
            pick(_SCORES),
            pick([0.0, nan]),
        )
        for _ in range(user_count * 20)
    ]
    predictions += [(topic, "2018-01-22", "one case", 3, 1.0, 0.0) for topic in topics]
    unlabeled_ids = (10**6, 10**8, 10**8 + 1)
    predictions += [
        (topics[0], "2018-01-22", "no case", user_id, 0.4, 0.0)
        for user_id in unlabeled_ids
    ]
    order_offsets = [n * DAY for n in (-1, 0, 5, 363, 364, 727, 728, 730, 731)]
    order_dates = [None, *(datetime(1995, 1, 1) + offset for offset in order_offsets)]

    return {
        "app_users": [
            (
                user_id,
                signup_time,
                pick(_TEXTS[:-1]),
                pick(_TEXTS[:4]),
                pick(_TEXTS[:-1]),
            )
            + (pick([None, -1, 0, 30, 31, 999]), pick(flags), pick(_TEXTS))
            for user_id, signup_time in signups.items()
        ],
        "trades": add_duplicates(trades),
        "app_events": add_duplicates(events),
        "deposits": [
            (-n, *sample_user_and_times()[:2], pick(_MONEY_AMOUNTS))
            + (
                pick(["settled"] * 5 + [None, "settled ", "SETTLED", "failed"]),
                pick(_TEXTS[:4]),
            )
            for n in range(user_count * 4)
        ],
        "user_labels": [
            (
                user_id,
                pick([*_DOUBLES, 2.0**63, -(2.0**63), 1e19]),
                pick([None, 0, 0, 1, 1, 2, -1]),
            )
            + (pick([None, 0, 1, 2, 3, -1]),)
            for user_id in [10**7, *list(signups)[: user_count * 9 // 10]]
        ],
        "label_lines": [
            (n, f"file {n % 2}.csv", line) for n, line in enumerate(_LABEL_LINES)
        ],
        "prediction_log": add_duplicates(predictions),
        "market_quotes": [
            (
                -n,
                series,
                pick([None, *[date(2016, 8, 1) + rng.randrange(240) * DAY] * 9]),
            )
            + (0.1 if series == "vol_pegged" else pick(_DOUBLES),)
            for n in range(400)
            for series in [
                pick([None, "vol_main", "vol_main", "VOL_MAIN", "vol_pegged"])
            ]
        ],
        "instruments": [
            (n, "T", pick(_TEXTS[:5]), pick([None, 1, 7]), pick(flags))
            for n in range(1, 7)
        ],
        "customer": [(n, pick([None, 1, 1, 2]), pick(_DOUBLES)) for n in range(40)],
        "orders": [
            (
                n,
                pick([None, 99, *range(35)]),
                pick(_TEXTS[:5]),
                pick([*_DOUBLES, 1e5, 6e5, 3e6]),
            )
            + (pick(order_dates), pick([None, "1-URGENT", "1-urgent"]))
            for n in range(150)
        ],
        "lineitem": add_duplicates(
            [
                (rng.randrange(40, 170), pick(_DOUBLES), pick(_DOUBLES))
                for _ in range(300)
            ]
        ),
    }
