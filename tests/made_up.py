"""Synthetic input tables for the tests. Many values are deliberately malformed."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.columns import SALES_FIELDS
from shelfcast.sources.tables import (
    CATEGORIES,
    SALES_FILES,
    ITEMS,
    SALES,
    SCORING_PAIRS,
    SHOPS,
    UPLOADS,
    TableSpec,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

HUGE_ID = 2**53 + 1
_SHOP_IDS = [0, 57, 10, 11, 5, 6, 8, 33, -2, HUGE_ID]
_ITEM_IDS = [*range(1, 19), -4, 40_000, HUGE_ID, HUGE_ID - 1]
# Blocks 17 and 32 have no sales at all.
_BLOCKS = [block for block in range(34) if block not in (17, 32)]
_INVALID_DATES = [
    None,
    "",
    "31.02.2014",
    "2014-03-05",
    "5.3.14",
    " 05.03.2014",
    "05.03.2014\n",
    "x",
]
_OUT_OF_RANGE_DATES = [
    "31.12.2012",
    "1.1.2016",
    "29.02.2016",
    "04.10.1582",
    "31.12.9999",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "inf",
    "1e999",
    "3.5",
    "1,5",
    "-1",
    "2 шт",
    "1d",
]
_EDGE_CASE_NUMBERS += [
    "0x1F",
    "9223372036854775808",
    "400000.01",
    "71",
    "23001",
    "٣",
    ".",
    "1e",
    "\t3",
]


def write_table(path: Path, spec: TableSpec, rows: Sequence[Sequence]) -> None:
    """Write rows as one Parquet file with the table's schema."""
    fields = [column.split() for column in spec.schema.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[TableSpec, Sequence[Sequence]]
) -> str:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for spec in (SALES, ITEMS, CATEGORIES, SHOPS, SCORING_PAIRS, UPLOADS, SALES_FILES):
        write_table(
            output_dir / f"{spec.name}.parquet", spec, rows_by_table.get(spec, [])
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, gaps, orphan IDs and key skew.

    One hot key accounts for a third of the sales rows.
    """
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    item_names = [
        None,
        "",
        " ",
        "\u00a0Том\u2003 2\t",
        'a "b", c',
        "a\r\nb",
        "back\\",
        "NA",
        "É😀",
    ]
    shop_names = [
        "Омск ТЦ",
        "Омск ТЦ",
        " a\u00a0b  c ",
        "One",
        None,
        " ",
        "омск\tтц",
        "`dot.ted`",
    ]
    category_names = [None, "Twin", "Twin", "twin", " Padded ", "😀", "～", *"ABCDEFGH"]
    return {
        SALES: sales,
        ITEMS: [
            (
                item_id,
                rng.choice(item_names),
                rng.choice([None, 99, 19, -1]) if item_id > 14 else item_id,
            )
            for item_id in _ITEM_IDS[1:-1]
        ],
        CATEGORIES: [*enumerate(category_names), (19, "Listed"), (-1, "Negative")],
        SHOPS: list(zip([57, 11, 5, 6, 8, 0, -2, HUGE_ID], shop_names)),
        SCORING_PAIRS: [
            (
                index * 3,
                rng.choice([*_SHOP_IDS, None, 20]),
                rng.choice([*_ITEM_IDS, None, 77]),
            )
            for index in range(300)
        ],
        UPLOADS: _generate_uploads(rng, sales),
        SALES_FILES: _generate_sales_files(rng, sales),
    }


def _generate_sales(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(edge_cases: Sequence, value):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    rows = []
    for _ in range(2400):
        block = rng.choice(_BLOCKS)
        date_format = rng.choice(["{:02}.{:02}.{}", "{}.{}.{}"])
        sale_date = date_format.format(
            rng.randint(8, 11), block % 12 + 1, 2013 + block // 12
        )
        item_id = _ITEM_IDS[min(int(rng.expovariate(0.15)), len(_ITEM_IDS) - 1)]
        price = rng.choice([99.0, 149.5, 100 / 3, rng.uniform(1, 900)])
        rows.append(
            (
                maybe_corrupt(_INVALID_DATES + _OUT_OF_RANGE_DATES, sale_date),
                maybe_corrupt([None, -1, 34, 36, 500], block),
                maybe_corrupt([None], rng.choice(_SHOP_IDS)),
                maybe_corrupt([None], item_id),
                maybe_corrupt([None, math.nan, 0.0, -0.0, -1.0, 6e5, 7e4], price),
                maybe_corrupt(
                    [None, math.nan, 0.0, 5e3],
                    rng.choice([1.0, 1.0, 2.0, 0.25, 7.0, -1.0]),
                ),
            )
        )
    rows += rng.choices(rows, k=200)
    rows.append(("09.01.2016", 36, 5, 900, 12.0, 1.0))
    rows += [("09.03.2014", 14, 5, 7, 7.0, rng.choice([1.0, 2.0])) for _ in range(1300)]
    line_numbers = rng.sample(range(-500, 10**12), len(rows))
    return [(line_no, *row) for line_no, row in zip(line_numbers, rows)]


def _format_sale_fields(
    rng: random.Random, sale: tuple, error_rate: float
) -> list[str | None]:
    sale_date, *numbers = sale[1:]
    number_formats = ["{}", "{}", "{}", " {} ", "{}e0"]
    texts = [rng.choice(number_formats).format(number) for number in numbers]
    sale_date = sale_date and rng.choice(
        [sale_date, sale_date.replace("10.", "12.", 1)]
    )
    return [
        sale_date,
        *(
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < error_rate else text
            for text in texts
        ),
    ]


def _generate_uploads(rng: random.Random, sales: Sequence[tuple]) -> list[tuple]:
    received_at = datetime.datetime(2015, 11, 1)
    rows = [
        (
            index * 200_003 - 9,
            max(index // 2, 70),
            received_at,
            *_format_sale_fields(rng, sale, 0.04),
        )
        for index, sale in enumerate(rng.sample(sales, 400))
    ]
    rows += rng.choices(rows, k=40) + [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _generate_sales_files(rng: random.Random, sales: Sequence[tuple]) -> list[tuple]:
    def format_csv_row(fields: Sequence[str | None]) -> str:
        texts = [(field or "").replace("\n", "") for field in fields]
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if "," in text or rng.random() < 0.1
                else text
            )
            for text in texts
        )

    contents = [
        None,
        "",
        "\n" + ",".join(SALES_FIELDS),
        ",".join(SALES_FIELDS),
        "\ufeff",
    ]
    for _ in range(30):
        header = [*SALES_FIELDS, *rng.choice([[], [], ["note"], ["date"], ["", "a,b"]])]
        header[0] = rng.choice(["date"] * 8 + ["DATE", " date"])
        rng.shuffle(header)
        lines = [format_csv_row(header)]
        for sale in rng.sample(sales, 12):
            values = dict(zip(SALES_FIELDS, _format_sale_fields(rng, sale, 0.1)))
            line = format_csv_row(
                [values.get(name, 'say "hi", twice') for name in header]
            )
            lines.append(
                rng.choice([line] * 10 + ["", " ", line + ",1", line + ',"open'])
            )
        line_ending = rng.choice(["\n", "\r\n"])
        contents.append(
            rng.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
    return [(file_id, "till.csv", content) for file_id, content in enumerate(contents)]
