"""A small edge-case dataset: nulls, ties, duplicates, boundary values and malformed files.

All data is synthetic, including the deliberately corrupted input files.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bidloom.schema import SOURCE_FIELDS, FEED_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from tests.support import utc

_SHARED_CHOICES = {
    "exchange": ["ALPHA"] * 6
    + ["BETA"] * 3
    + ["alpha", "ALPHA ", "A,B", "É", "𝔸", "ｚ", "", None],
    "trader": [
        "Acme",
        " ACME ",
        "Ébène",
        "ébène",
        'The "Firm"',
        "A & <B>",
        "x" * 3000,
        "",
        None,
    ],
    "traderid": [1, 1, 1, 2, 3, 4, 5, -7, 0, 2**40, None],
    "domain": [".ONE", ".one", "", None],
    "country": ["São", "São", "Utopia, North", None],
    "device": ["Laptop"] * 4 + ["Slate", "", None],
    "requests": [10, 20, 50, 100, 100, 0, -1, 2**31 + 5, None],
    "bids": [0, 1, 5, 5, 10, 200, -1, None],
    "timeouts": [0, 0, 1, 2, 10, 60, -1, None],
}
_RAW_CHOICES = {
    **_SHARED_CHOICES,
    "load_id": [1, 2, 3],
    "arrived_at": [
        utc(text)
        for text in (
            "2025-03-12",
            "2025-03-13 23:59:59.999999",
            "2025-03-14",
            "2025-03-17",
        )
    ],
    "datetime": [
        *(
            f"2025-03-{day:02d} {hour:02d}:00:00"
            for day in (3, 12, 13, 24)
            for hour in (0, 1, 23)
        ),
        *("2025-03-11 23:59:59.999999", "2025-03-16T23:59:59.999999Z", "2025-03-17"),
        *("2025-03-01T02:00:00+05:30", "2025-03-09 02:30:00", " 2025-03-23 12:00:00 "),
        *(
            "1969-12-31 23:30:00",
            "2025-02-30 10:00:00",
            "12/03/2025 10:00",
            "unknown",
            "",
            None,
        ),
    ],
    "revenue": [
        "$2.50",
        "$7.5025",
        "9",
        "US$7",
        "$-5",
        "-$5",
        "$1,007.50",
        "5$",
        "",
        None,
    ],
    "avg_time": [
        "100",
        "100.0",
        "250.5",
        " 81 ",
        "8.1e+01",
        "0",
        "-3",
        "9000",
        "81 ms",
        "",
        None,
    ],
}
_FEED_CHOICES = {
    **_SHARED_CHOICES,
    "file_id": [1, 2, 3],
    "arrived_at": [
        utc(text)
        for text in (
            "2025-04-02 13:00",
            "2025-04-02 13:00:00.000001",
            "2025-04-03",
            "2025-04-05",
        )
    ],
    "datetime": [
        *(utc("2025-04-02 10:00") + timedelta(minutes=30 * step) for step in range(8)),
        *(
            utc("2025-04-02 14:00:00.000001"),
            utc("2025-04-04"),
            utc("1969-12-31 23:50"),
            None,
        ),
    ],
    "revenue": [2.5, 0.1, -5.0, 1e-7, None],
    "avgtime": [100.0, 250.5, None],
}


def write_edge_case_tables(spark: SparkSession, folder: str) -> None:
    """Write all eleven edge-case tables to ``folder`` as Parquet."""
    rng = random.Random(7)

    def generate_rows(choices: dict, count: int) -> list[dict]:
        rows = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10) + [rows[0]] * (count // 10)

    def save(name: str, rows: list, schema) -> None:
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )

    def add_ingest_metadata(texts: list[str]) -> list[tuple]:
        return [
            (i, i + 1, rng.choice(_FEED_CHOICES["arrived_at"]), t)
            for i, t in enumerate(texts)
        ]

    raw = generate_rows(_RAW_CHOICES, 500)
    non_finite = [
        {**raw[1], "exchange": "GAMMA", "revenue": f"${value}", "avg_time": value}
        for value in ("NaN", "Infinity")
    ]
    chain = [
        {**raw[2], "traderid": 100 + i // 2, "trader": f"n{(i + 1) // 2}"}
        for i in range(30)
    ]
    save("bid_records", raw + non_finite + chain, RAW_SCHEMA)
    save("bid_feed", generate_rows(_FEED_CHOICES, 300), FEED_SCHEMA)

    archive = spark.read.parquet(f"{folder}/bid_feed.parquet")
    archive = archive.drop("file_id", "arrived_at", "device", "timeouts")
    encoded = {
        name: F.encode(name, "UTF-8")
        for name, dtype in archive.dtypes
        if dtype == "string"
    }
    archive = archive.withColumns(encoded).withColumnRenamed("avgtime", "avg_time")
    archive.write.parquet(f"{folder}/bid_archive.parquet")

    source_records = [
        {
            name: row[field]
            for name, field in zip(SOURCE_FIELDS, RAW_FIELDS, strict=True)
        }
        for row in raw[:120]
    ]
    file_schema = (
        "file_id long, file_name string, arrived_at timestamp, file_text string"
    )
    line_schema = "file_id long, line_no long, arrived_at timestamp, line_text string"
    save(
        "bid_json_files",
        add_ingest_metadata(_make_json_documents(source_records)),
        file_schema,
    )
    save(
        "bid_xml_files",
        add_ingest_metadata(_make_xml_documents(source_records)),
        file_schema,
    )
    save(
        "bid_json_lines",
        add_ingest_metadata(_make_json_lines(source_records)),
        line_schema,
    )
    save(
        "bid_csv_lines",
        add_ingest_metadata(_make_csv_lines(source_records)),
        line_schema,
    )

    foreign_keys = [*range(1, 7), 1, 1, 99, None]
    order_choices = {
        "lo_orderkey": range(40),
        "lo_linenumber": [1, 2],
        **dict.fromkeys(("lo_orderdate", "lo_partkey", "lo_suppkey"), foreign_keys),
        "lo_quantity": [1, None],
        "lo_revenue": [100, 2**40, 0, -50, None],
    }
    int_cols = ("lo_linenumber", "lo_quantity")
    schema = ", ".join(
        f"{name} {'int' if name in int_cols else 'long'}" for name in order_choices
    )
    save("lineorder", generate_rows(order_choices, 600), schema)
    years = enumerate([2018, 2018, 2019, 2021, 2022, 2022], start=1)
    dates = [(key, date(year, 1, key), year) for key, year in years]
    save("dwdate", dates, "d_datekey long, d_date date, d_year int")
    categories = ["MFGR#12"] * 4 + ["MFGR#12 ", None]
    brands = ["MFGR#122", "MFGR#1210", "MFGR#122 ", None, "MFGR#123", "mfgr#122"]
    parts = list(zip(range(1, 7), [None] * 6, categories, brands, strict=True))
    save(
        "star_part",
        parts,
        "p_partkey long, p_name string, p_category string, p_brand1 string",
    )
    regions = enumerate(
        ["AMERICA", "AMERICA", "AMERICA ", "America", "ASIA", None], start=1
    )
    suppliers = [(key, None, region) for key, region in regions]
    save("star_supplier", suppliers, "s_suppkey long, s_name string, s_region string")


def write_empty_tables(spark: SparkSession, like: str, folder: str) -> None:
    """Write empty tables with the same names and schemas as those in the ``like`` directory."""
    for table_path in Path(like).glob("*.parquet"):
        spark.read.parquet(str(table_path)).limit(0).write.parquet(
            f"{folder}/{table_path.name}"
        )


def _make_json_documents(records: list[dict]) -> list[str]:
    pretty = json.dumps(records[:50], indent=2)
    nonconforming = {
        "bids": "7",
        "requests": "n/a",
        "timeouts": 1.5,
        "extra": {"bids": 1000},
    }
    return [
        *(
            pretty,
            pretty.replace("\n", "\r\n"),
            json.dumps(records[50:], ensure_ascii=False),
        ),
        *(json.dumps(nonconforming), "[]", "[{}]"),
        *(pretty[:-200], pretty + " and more", "[{}, 5]", "", "export failed\n"),
    ]


def _make_json_lines(records: list[dict]) -> list[str]:
    lines = [json.dumps(record) for record in records]
    edge_case = json.dumps(
        {"bids": "7", "tags": [], "on": False, 'a "b"': {"bids": 1}, "Bids": 2}
    )
    return [
        *lines,
        lines[0],
        edge_case,
        "{}",
        "",
        "  ",
        lines[1][:-9],
        f"[{lines[2]}]",
        "7",
        "oops",
    ]


def _make_xml_documents(records: list[dict]) -> list[str]:
    def to_element(name: str, value: object) -> str:
        return (
            f"<{name}/>" if value is None else f"<{name}>{escape(str(value))}</{name}>"
        )

    rows = (
        "".join(to_element(*field) for field in record.items()) for record in records
    )
    body = "\n".join(
        f'<row seq="{i}">{row}<extra>1</extra></row>' for i, row in enumerate(rows)
    )
    document = f'<?xml version="1.0" encoding="UTF-8"?>\n<rows>{body}</rows>'
    ascii_escaped = document.encode("ascii", "xmlcharrefreplace").decode()
    truncated = document[: len(document) // 2]
    return [
        document,
        ascii_escaped,
        truncated,
        "<rows><row/></rows>",
        "<rows/>",
        "",
        "oops",
    ]


def _make_csv_lines(records: list[dict]) -> list[str]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '\\"') + '"' if set(text) & set(',"') else text

    lines = [",".join(map(format_field, record.values())) for record in records]
    header = ",".join(SOURCE_FIELDS)
    return [
        *lines,
        lines[0],
        header,
        "",
        "  ",
        "2025-04-01",
        ",BETA",
        lines[1] + ",1,2",
        ",,,",
    ]
