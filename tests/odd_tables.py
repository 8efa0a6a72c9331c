"""Small versions of all tables, populated with edge cases.

All data is synthetic, including the homes, contact details, prompts, replies
and their malformed variants.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lintel.plans.housing import FEED_SCHEMAS, HOME_SCHEMA

NAN = float("nan")
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

SCHEMAS = FEED_SCHEMAS | {
    "homes": HOME_SCHEMA,
    "home_csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "endpoint_responses": (
        "response_id bigint, request_id bigint, temperature double, received_at timestamp, "
        "http_status int, body_text string"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double"
    ),
    "events": "event_id bigint, user_id bigint, value double",
}

NEIGHBORHOODS = [
    "Ash",
    "ash",
    "Ash ",
    " Ash",
    "A.sh",
    "",
    None,
    "NA",
    'The "Ash", East',
    "back\\slash'",
    "two\nlines",
    "car\rriage\r\n",
    "`tick` ${env:HOME}",
    "Élan",
    "Ａ",
    "\U0001f3e1",
]
CONDITIONS = [
    "5",
    "6",
    "7",
    "3",
    " 7 ",
    "06",
    "+4",
    "5.5",
    "-8.9",
    "1e1",
    ".5",
    "2.",
    "5d",
    "nan",
    "Infinity",
    "6,5",
    "7/10",
    "",
    None,
    "1e18",
    "1e999",
    "\t4",
    "4\n",
    "٤",
]
PROMPTS = [
    None,
    "",
    "plain words",
    "write to pat@example.com",
    "desk@office",
    "a@b.-",
    "@example.com",
    "5551234567",
    "555-123-4567",
    "555.123 4567",
    "555\n123 4567",
    "(555) 123-4567",
    "55512345678",
    "0.1234567890",
    "ref_5551234567",
    "é5551234567",
    "5551234567x",
    "\U000104015551234567",
    "555--123--4567",
    "555-1234567",
    "٥" * 10,
    "\U0001d7d3" * 10,
    "a" * 60_000 + " pat@example.com",
    "Predicted Class: 0\nPredicted Probability: 0.1999",
    "Predicted Class: 0\nPredicted Probability: 0.2000",
    "Predicted Class:1\nPredicted Probability: \n.8",
    "Predicted Class: 72\nPredicted Probability: 0.41.",
    "predicted class: 0\npredicted probability: 0.5",
    "Predicted Class: none, Predicted Class: 0",
    "Predicted Probability: - Predicted Probability: 0.5 Predicted Probability: 0.9",
    "Predicted Probability: .",
]

VALID_REPLY = {
    "prediction_label": "a",
    "confidence_level": "",
    "top_reason": "s",
    "second_reason": '"\\',
    "next_step": "é🏡",
}
_VALID_REPLY_JSON = json.dumps(VALID_REPLY)
REPLIES = [
    _VALID_REPLY_JSON,
    json.dumps(VALID_REPLY, indent=2, ensure_ascii=False),
    f" \n{_VALID_REPLY_JSON}　\t",
    None,
    "",
    " ",
    _VALID_REPLY_JSON[:-9],
    f"```json\n{_VALID_REPLY_JSON}\n```",
    f"Sure: {_VALID_REPLY_JSON}",
    f"{_VALID_REPLY_JSON} Done.",
    _VALID_REPLY_JSON * 2,
    f"{_VALID_REPLY_JSON},{_VALID_REPLY_JSON}",
    f"{_VALID_REPLY_JSON}]",
    f"[{_VALID_REPLY_JSON}]",
    json.dumps(_VALID_REPLY_JSON),
    "1",
    "null",
    "true",
    "{}",
    _VALID_REPLY_JSON.replace('"a"', "'a'"),
    _VALID_REPLY_JSON[:-1] + ",}",
    _VALID_REPLY_JSON.replace('"s"', '"line\nbreak"'),
    _VALID_REPLY_JSON.replace("top_reason", "Top_Reason"),
    _VALID_REPLY_JSON.replace("top_reason", "top_\\u0072eason"),
    _VALID_REPLY_JSON[:-1] + ', "extra": NaN}',
    _VALID_REPLY_JSON[:-1] + ', "extra": 01}',
    _VALID_REPLY_JSON[:-1] + ', "top_reason": "later"}',
    _VALID_REPLY_JSON[:-1] + ', "top_reason": 2}',
    '{"top_reason": 2, ' + _VALID_REPLY_JSON[1:],
    _VALID_REPLY_JSON[:-1] + ', "notes": {"next_step": 1, "next_step": 2}}',
    json.dumps(VALID_REPLY | {"next_step": "\n" * 30_000}),
    *(
        json.dumps(VALID_REPLY | {"confidence_level": value})
        for value in (1, 0.5, True, None, ["x"], {"x": "y"}, "null")
    ),
]


def answer(content):
    return json.dumps(
        {"choices": [{"message": {"role": "assistant", "content": content}}, 7]}
    )


RESPONSE_BODIES = [
    *map(answer, [*REPLIES, 5, ["x"], "🏡" * 250]),
    None,
    "",
    "<html>Busy</html>",
    '{"choices": []}',
    '{"error": {}}',
    answer("x")[:-3],
    answer("x") + " more",
    f"[{answer('x')}]",
    '{"choices": {"message": {"content": "x"}}}',
    json.dumps({"choices": [json.dumps({"message": {"content": "x"}})]}),
]

_RECORD = (
    "7,Ash,Detached,OneFloor,5,5,1990,800.0,1480,2,3,1.0,0.0,0.0,7200.0,Regular,,250000"
)
HEADER = ",".join(column.split()[0] for column in HOME_SCHEMA.split(", "))
CSV_LINES = [
    HEADER,
    _RECORD,
    _RECORD,
    "",
    HEADER,
    '"home_id",x',
    "home_id",
    _RECORD + ",",
    _RECORD.rpartition(",")[0],
    " ",
    "," * 17,
    "#" + _RECORD,
    ",".join(f'"{field}"' for field in _RECORD.split(",")),
    *(
        _RECORD.replace("Ash", text)
        for text in (
            '"A, ""b"""',
            " Ash ",
            '" Ash "',
            '""',
            '"NA"',
            " NA",
            "na",
            'A"sh',
            '"Ash',
            '"Ash"x',
            "a\\",
            '"a\\"',
            '""""',
            "é🏡",
            '"' + 'long, ""text"" ' * 5000 + '"',
        )
    ),
    *(
        _RECORD.replace("1480", text)
        for text in (
            " 1480 ",
            "+1480",
            "-0",
            "1480.5",
            "1480.0",
            '"2,480"',
            "1480 sqft",
            "9223372036854775807",
            "9223372036854775808",
            "None",
            " ",
            "1e3",
        )
    ),
    *(
        _RECORD.replace("7200.0", text)
        for text in (
            "7200f",
            "7.2e3",
            " .5 ",
            "7200",
            "1e999",
            "inf",
            "NaN",
            "n/a",
            "0x10",
            "?",
        )
    ),
]

MINIMAL_TABLES = {
    "homes": [
        (i, None, None, None, 5, None, 1990, None, 1000, 1, 2, *[None] * 6, 100_000)
        for i in (1, 1, 2)
    ],
    "home_csv_lines": [(1, "", 1, HEADER)],
    "listing_feed": [(1, START, START, 7, *[None] * 17)],
    "score_log": [(1, 1, START, *[None] * 6)],
    "explain_requests": [(1, None, START, "", None)],
    "endpoint_responses": [(1, 1, 0.0, START, None, None)],
    "reply_archive": [(1, START, None)],
}


def make_home(home_id, rng):
    """Generate a home row with a constant column, an all-missing one, one too sparse to impute and two identical ones."""
    quality = rng.randint(1, 10)
    area = rng.randint(500, 4000)
    return (
        home_id,
        NEIGHBORHOODS[home_id % len(NEIGHBORHOODS)],
        (
            "Lighthouse"
            if home_id == 3
            else rng.choice(["Detached"] * 5 + ["Row", "row", None])
        ),
        rng.choice(["1.5Loft", "OneFloor", None]),
        quality,
        rng.choice(CONDITIONS),
        rng.randint(1900, 2020),
        rng.choice([None, NAN, 0.0, *(rng.uniform(1, 3000) for _ in range(17))]),
        area,
        2,
        quality,
        rng.choice([None, NAN, 1.0, 2.0, 3.0]),
        rng.choice([None, NAN]),
        rng.choice([None, 900.0, 12_000.5] + [0.0] * 30),
        rng.choice([NAN] + [1e6 + rng.randint(0, 50)] * 12),
        "Regular",
        rng.choice([None] * 8 + ["", "Cinder"]),
        (
            5_000_000
            if home_id == 6
            else round(20_000 * quality + 60 * area + rng.randint(-30_000, 30_000), -4)
        ),
    )


def tables():
    rng = random.Random(7)
    homes = [make_home(home_id, rng) for home_id in range(0, 360, 3)]

    def make_timestamp():
        return START + timedelta(
            hours=rng.choice([0, 11, 13, 23.9999, 24, 500]),
            microseconds=rng.randint(0, 1),
        )

    listings = [
        (
            make_timestamp(),
            *make_home(rng.choice([3, 3, 3, 6, 1000 + i]), rng)[:-1],
            None,
        )
        for i in range(40)
    ]
    listings += [
        (make_timestamp(), 2000 + i, "Unseen", *row[2:])
        for i, row in enumerate(homes[:20])
    ]
    listings += [(*listings[0][:6], text, *listings[0][7:]) for text in ("5", "5.5")]
    deliveries = listings + listings[:5] + [listings[7]] * 30

    def make_score_row(score_id):
        label = rng.choice([0, 0, 1, 1, 1, None, 2])
        actual_price = rng.choice([None, 100_000, 250_000, 300_000])
        predicted_prices = [
            rng.choice([None, NAN, 100_000.0, 200_000.0, 400_000.0]) for _ in "ab"
        ]
        continuous_prob = rng.choice(
            [
                None,
                NAN,
                0.5,
                0.3,
                0.7,
                0.03125,
                0.0,
                -0.0,
                1.0,
                1.5,
                *(rng.random() for _ in range(9)),
            ]
        )
        discrete_prob = rng.choice([None, 0.25, 0.5, 0.5, 0.75 if label else 0.6])
        return (
            score_id,
            rng.choice([3, 3, 1, *range(0, 48, 9)]),
            make_timestamp(),
            actual_price,
            label,
            *predicted_prices,
            continuous_prob,
            discrete_prob,
        )

    prompts = PROMPTS + ["Predicted Class: 0"] * len(RESPONSE_BODIES)
    responses = [
        (len(PROMPTS) + i, 0.0, START, 200, body)
        for i, body in enumerate(RESPONSE_BODIES)
    ]
    responses += [
        (
            request_id,
            temperature,
            make_timestamp(),
            rng.choice([200, 200, 200, 202, 500, None]),
            rng.choice(RESPONSE_BODIES[:4]),
        )
        for request_id in [*range(len(prompts) + 2), *[2] * 40]
        for temperature in ((0.0, 0.7) if request_id < len(PROMPTS) else (0.7,))
        if rng.random() < 0.9
    ]
    rng.shuffle(responses)
    replies = [
        (reply_id, make_timestamp(), text) for reply_id, text in enumerate(REPLIES)
    ]
    lines = [
        (i, ["a b.csv", "c/d=e.csv"][i % 2], i // 2 + 1, text)
        for i, text in enumerate([HEADER, *CSV_LINES])
    ]
    return {
        "homes": homes + homes[:7] + [homes[11]] * 60,
        "home_csv_lines": lines,
        "listing_feed": [
            (i, make_timestamp(), *listing)
            for i, listing in enumerate(rng.sample(deliveries, len(deliveries)))
        ],
        "score_log": [make_score_row(score_id) for score_id in range(300)],
        "explain_requests": [
            (i, None, make_timestamp(), "Mail help@example.com", text)
            for i, text in enumerate(prompts)
        ],
        "endpoint_responses": [(i, *response) for i, response in enumerate(responses)],
        "reply_archive": replies + replies[:6] + [replies[0]] * 20,
        "customer": [
            (1, "x", 3, float("inf")),
            (2, None, None, -1.5),
            (3, "y", 3, 2.5),
        ],
        "orders": [(1, None, NAN)],
        "lineitem": [(1, 2, 3, 4, 5.0, 6.0, 0.1, 0.2)] * 3,
        "events": [(1, 7, 1e-300)],
    }


def write_table(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
    }
    arrow_types["timestamp"] = pa.timestamp("us", "UTC")
    schema = pa.schema(
        (column.split()[0], arrow_types[column.split()[1]])
        for column in SCHEMAS[table_name].split(", ")
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(output_dir, **overrides):
    """Write all tables to `output_dir` and return its path. `overrides` maps table names to replacement rows."""
    for table_name, rows in (tables() | overrides).items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
