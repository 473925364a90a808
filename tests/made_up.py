"""Test data builders. All data is synthetic, including the patient records and the deliberately corrupted text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.intake.exports import HEADER
from tallyhouse.sources.inputs import SALES_FIELDS, SCHEMAS, input_path

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MARCH = date(2021, 3, 3)
APRIL = date(2021, 4, 3)
MAY = date(2021, 5, 3)

# A valid default record, in raw text and typed form.
_DEFAULT_TEXT_RECORD = dict(
    zip(
        SALES_FIELDS,
        "1;10;14.02.21;7;Velo KG;Bonn;DN00;DE;P1;Bell;ACC;Extras;AS;2;ST;90;EUR;9;100;10;60".split(
            ";"
        ),
    )
)
_DEFAULT_TYPED_RECORD = _DEFAULT_TEXT_RECORD | dict(
    order_number=1,
    order_item=10,
    order_date=date(2021, 2, 14),
    customer_id=7,
    sales_quantity=2,
)
_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "boolean": pyarrow.bool_(),
    "double": pyarrow.float64(),
    "date": pyarrow.date32(),
    "string": pyarrow.string(),
    "decimal(5,2)": pyarrow.decimal128(5, 2),
    "decimal(13,2)": pyarrow.decimal128(13, 2),
    "decimal(15,2)": pyarrow.decimal128(15, 2),
    "decimal(19,6)": pyarrow.decimal128(19, 6),
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pyarrow.Table:
    """Build an Arrow table with an input table's schema. Decimals may be strings; missing columns are null."""
    columns = {}
    for column, sql_type in (
        field.split() for field in SCHEMAS[table_name].split(", ")
    ):
        values = [row.get(column) for row in rows]
        if sql_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[column] = pyarrow.array(values, _ARROW_TYPES[sql_type])
    return pyarrow.table(columns)


def input_table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from the given rows with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def order_lines(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Create typed records, numbered from 1, by applying each mapping of overrides to the default record."""
    rows = [
        {"row_num": n, "load_date": MARCH, **_DEFAULT_TYPED_RECORD, **overrides}
        for n, overrides in enumerate(changes, start=1)
    ]
    return input_table(spark, "order_lines", *rows)


def export_records(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Create text records, numbered from 1, by applying each mapping of overrides to the default record."""
    rows = [
        {"row_num": n, "load_date": MARCH, **_DEFAULT_TEXT_RECORD, **overrides}
        for n, overrides in enumerate(changes, start=1)
    ]
    return input_table(spark, "export_records", *rows)


def make_export_line(**overrides: str) -> str:
    """Build an export file line from the default record with the given field overrides."""
    return ";".join((_DEFAULT_TEXT_RECORD | overrides).values())


def write_export(export_dir: Path, file_name: str, *lines: str) -> str:
    """Write an export file and return its directory."""
    export_dir.mkdir(parents=True, exist_ok=True)
    (export_dir / file_name).write_text(
        "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
    )
    return str(export_dir)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pyarrow.parquet.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_path(str(data_dir), table_name),
            row_group_size=300,
        )
    return str(data_dir)


_BLANKS = [None, "", " ", "\t\N{NO-BREAK SPACE}"]
_EDGE_CASE_TEXT = [
    *_BLANKS,
    "NA",
    "None",
    " NULL",
    "a;b",
    'say "hi"',
    '"',
    "%s %d",
    "\N{BICYCLE}" * 11,
    "x" * 255,
]
_EDGE_CASE_TEXT += [
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "\N{FULLWIDTH TILDE}",
    " padded\N{IDEOGRAPHIC SPACE}",
    "y" * 254,
]
_EDGE_CASE_INTEGERS = [
    *_BLANKS,
    "0",
    "-0",
    "007",
    "+3",
    "-4",
    " 10 ",
    "010",
    "12x",
    "4,0",
    "1e3",
    "1 0",
    "NaN",
    "-",
]
_EDGE_CASE_INTEGERS += [
    "2147483647",
    "2147483648",
    "-2147483649",
    "9223372036854775807",
    "9223372036854775808",
    "1" * 260,
]
_EDGE_CASE_INTEGERS += ["\N{ARABIC-INDIC DIGIT ONE}"]
_EDGE_CASE_AMOUNTS = [
    *_BLANKS,
    "0",
    "0,005",
    "-0,005",
    "0,004999",
    "1.234,56",
    "9,5 €",
    "1e2",
    "5,",
    ",5",
    ",",
    "+1.5",
]
_EDGE_CASE_AMOUNTS += [
    "0,0000001",
    "0,000001",
    "9999999999999,995",
    "-9999999999999,994",
    "10000000000000",
    "\t3,25 ",
    "nan",
]
_EDGE_CASE_DATES = [
    *_BLANKS,
    "4.1.07",
    "01.01.68",
    "01.01.69",
    "29.02.00",
    "29.02.21",
    "31.04.20",
    "00.00.00",
    "1.1.21 ",
]
_EDGE_CASE_DATES += [
    "04.01.2007",
    "2021-03-25",
    "2021-3-25",
    "1899-12-31",
    "1/2/1899",
    "02/08/16",
    "1-2-2016",
    "1.2-16",
]
_EDGE_CASE_COUNTRIES = [
    *_BLANKS,
    "GER",
    " GER ",
    "ger",
    "DEU",
    "USA",
    "u.s. ",
    "UK",
    "FRA",
    "de",
    "Germany",
    "N/A",
    "D",
]
_EDGE_CASE_CURRENCIES = [
    *_BLANKS,
    "€",
    "\N{NO-BREAK SPACE}€",
    "$",
    "£",
    "Euro",
    "eur ",
    "US",
    "DOLLARS AND CENTS",
]
_LOAD_DATES = [
    date(2018, 6, 3),
    date(2019, 12, 31),
    date(2020, 1, 1),
    MARCH,
    date(2022, 1, 1),
    date(2023, 2, 3),
]
_ICD_CODES = ["I10.0", "I10.90", "E78.5", "E78", "H40.1", "H25.8", "B99", "C00"]
_EDGE_CASE_ICD_CODES = [
    *_BLANKS,
    " i10.0 ",
    "I1",
    "I10.",
    "I10.123",
    "Z99.9",
    "free text",
    "I10.0\n",
]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with many edge cases and skewed, low-cardinality keys (a hot key in 1/3 of rows)."""
    rng = Random(seed)
    return {
        "order_lines": _generate_deliveries(
            rng, [_generate_typed_record(rng) for _ in range(900)]
        ),
        "export_records": _generate_deliveries(
            rng, [_generate_text_record(rng) for _ in range(900)]
        ),
        "export_lines": _generate_export_lines(rng),
        "stored_facts": [
            {
                "line_key": key,
                "customer_id": rng.choice([None, 0, 3, 999]),
                "revenue_usd": "1.000001",
            }
            for key in ("None-10", "2-10", "3-010", "11-20", "5000-10")
        ],
        "stored_customer_hub": [
            {
                "hub_customer_id": i * 2,
                "load_date": rng.choice([None, MARCH]),
                "customer_id": customer_id,
            }
            for i, customer_id in enumerate(
                [None, 0, 1, 2, 3, 3, None, 10, 11, 25, 777]
            )
        ],
        "stored_customer_sat": [
            {
                "hub_customer_id": hub_id,
                "load_date": load_date,
                "cust_descr": rng.choice(["A", "A", "a", None]),
            }
            for hub_id in range(15)
            for load_date in rng.sample(
                [*_LOAD_DATES, date(2019, 2, 14), date(2021, 2, 14)], hub_id % 8
            )
        ],
        "patient_histories": _generate_practice_rows(rng, "anamnesen"),
        "eye_exams": _generate_practice_rows(rng, "messwerte"),
        "diagnosis_groups": [
            {
                "code_from": code_from,
                "code_to": code_to,
                "chapter": chapter,
                "title": f"{code_from} to {code_to}",
            }
            for code_from, code_to, chapter in [
                ("I10", "I15", 9),
                ("E70", "E90", 4),
                ("E00", "E78", 44),
                ("H40", "H25", 7),
            ]
        ],
        "diagnosis_chapters": [
            {"chapter": 9, "title": "Heart"},
            {"chapter": 4, "title": "Metabolism"},
        ],
        "stored_warehouse": _generate_stored_warehouse(rng),
        "stored_mart": _generate_stored_mart(rng),
        "stored_vault": _generate_stored_vault(rng),
    }


def _maybe_edge_case(rng: Random, default: object, edge_cases: Sequence) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _skewed_choice(rng: Random, values: Sequence) -> object:
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_valid_record(rng: Random) -> dict:
    order, item = _skewed_choice(
        rng, [(order, item) for order in range(1, 120) for item in (10, 20, 100)]
    )
    customer = _skewed_choice(rng, range(40))
    product = _skewed_choice(rng, range(25))
    revenue = rng.randrange(1, 100_000)
    amounts = {
        "revenue": revenue,
        "discount": 500,
        "revenue_usd": revenue * 6 // 5,
        "discount_usd": 600,
    }
    return {
        "order_number": order,
        "order_item": item,
        "order_date": date(
            rng.randrange(2018, 2024), rng.choice([1, 2, 12]), rng.choice([1, 14])
        ),
        "customer_id": customer,
        "cust_descr": rng.choice(["Firm %d", "FIRM %d "]) % (customer // 2),
        "city": f"Town {customer // 3}",
        "sales_org": f"S{customer % 4}",
        "country": ["DE", "US", "GB", "FR"][customer % 4],
        "product_id": f"P{product}",
        "prod_descr": f"Product {product // 2}",
        "prod_cat": f"C{product % 3}",
        "cat_descr": f"Category {product % 3}",
        "division": "AS",
        "sales_quantity": rng.randrange(-2, 9),
        "unit_of_measure": "ST",
        "currency": "EUR",
        **{
            name: Decimal(cents) / 100
            for name, cents in (amounts | {"costs_usd": revenue // 2}).items()
        },
    }


def _generate_typed_record(rng: Random) -> dict:
    edge_cases = {
        "bigint": [None, 0, -5, 100_000, 2**62],
        "int": [None, 0, -10, 2**31 - 1],
        "date": [None, date(1969, 1, 7), date(2068, 12, 24), date(2020, 2, 29)],
        "decimal(13,2)": [
            None,
            "0",
            "0.01",
            "6.00",
            "6.01",
            "-20.00",
            "99999999999.99",
            "-99999999999.99",
        ],
        "string": _EDGE_CASE_TEXT,
        "country": _EDGE_CASE_COUNTRIES,
        "currency": _EDGE_CASE_CURRENCIES,
    }
    valid = _generate_valid_record(rng)
    record = {
        name: _maybe_edge_case(
            rng, valid[name], edge_cases.get(name, edge_cases[dtype])
        )
        for name, dtype in SALES_FIELDS.items()
    }
    return record | {"country": None} if record["sales_org"] == "S3" else record


def _generate_text_record(rng: Random) -> dict:
    edge_cases = {
        "bigint": _EDGE_CASE_INTEGERS,
        "int": _EDGE_CASE_INTEGERS,
        "date": _EDGE_CASE_DATES,
        "decimal(13,2)": _EDGE_CASE_AMOUNTS,
        "string": _EDGE_CASE_TEXT,
        "country": _EDGE_CASE_COUNTRIES,
        "currency": _EDGE_CASE_CURRENCIES,
    }
    valid = _generate_valid_record(rng)
    record = {name: str(value).replace(".", ",") for name, value in valid.items()}
    record["order_date"] = f"{valid['order_date']:%d.%m.%y}"
    return {
        name: _maybe_edge_case(
            rng, record[name], edge_cases.get(name, edge_cases[dtype])
        )
        for name, dtype in SALES_FIELDS.items()
    }


def _generate_deliveries(rng: Random, records: list[dict]) -> list[dict]:
    """Duplicate some records, then assign load dates and non-contiguous row numbers unrelated to those dates."""
    records = records + rng.choices(records, k=len(records) // 5)
    row_nums = rng.sample(range(1, 10 * len(records)), len(records))
    return [
        {"row_num": n, "load_date": rng.choice(_LOAD_DATES), **record}
        for n, record in zip(row_nums, records)
    ]


def _generate_export_lines(rng: Random) -> list[dict]:
    def format_field(value: str | None) -> str:
        must_quote = value and (";" in value or value.startswith('"'))
        return (
            '"' + (value or "").replace('"', '""') + '"'
            if must_quote or rng.random() < 0.03
            else value or ""
        )

    def random_line() -> str:
        line = ";".join(map(format_field, _generate_text_record(rng).values()))
        malformed_lines = [
            "",
            " ",
            ";",
            line + ";",
            line + ";extra",
            line[: len(line) // 2],
            f'"{line}',
            f'"1"2"{line}',
        ]
        return _maybe_edge_case(rng, line, malformed_lines)

    files = {
        "b.csv": [
            BYTE_ORDER_MARK + HEADER,
            *(random_line() for _ in range(600)),
            "",
            "",
        ],
        "a 100%+ü=.csv": [HEADER, "", *(random_line() for _ in range(200))],
        "_empty header.csv": ["", *(random_line() for _ in range(20))],
        "header only.csv": [HEADER],
        "z" * 251 + ".csv": [HEADER, make_export_line()],
    }
    rows = [
        {"file_name": file_name, "line_no": 5 + 3 * i, "line_text": text}
        for file_name, lines in files.items()
        for i, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_practice_rows(rng: Random, kind: str) -> list[dict]:
    edge_case_files = [
        f"praxis__{kind}.csv",
        f"Praxis_x_{kind}.csv",
        f"praxis_x_{kind}.csv\n",
        "praxis_au_anamnesen.csv",
        "",
    ]
    edge_case_measurements = [None, float("nan"), float("inf"), -0.0, 0.0, 180.0]

    def random_icd_code() -> object:
        return rng.choice(_ICD_CODES if rng.random() < 0.7 else _EDGE_CASE_ICD_CODES)

    def random_measurement() -> object:
        return _maybe_edge_case(rng, rng.randrange(40) / 2, edge_case_measurements)

    def random_exam_date() -> object:
        return _maybe_edge_case(
            rng,
            f"{rng.randrange(1, 32)}.2.{rng.choice([2022, 2023])}",
            _EDGE_CASE_DATES,
        )

    rows = [
        {
            "source_file": _maybe_edge_case(
                rng,
                f"praxis_{_skewed_choice(rng, ['st_anna', 'au', 'Zell'])}_{kind}.csv",
                edge_case_files,
            ),
            "patient_id": _maybe_edge_case(
                rng, _skewed_choice(rng, range(1, 60)), [None, 0, -1]
            ),
            **{
                column: random_icd_code()
                for column in ("anamnese1", "anamnese2", "diagnose")
            },
            **{
                column: random_measurement()
                for column in ("tensio", "refraktion", "visus")
            },
            "untersuchungsdatum": random_exam_date(),
        }
        for _ in range(300)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_stored_warehouse(rng: Random) -> list[dict]:
    """Generate warehouse rows with low-cardinality keys that are duplicated, null or differ only in case or padding."""
    tables = [
        "Country",
        "SalesOrg",
        "Customer",
        "Date",
        "Order",
        "ProductCategory",
        "Product",
        "FactSales",
        "country",
    ]
    key_values = [
        "A",
        "A",
        "A ",
        "a",
        " A",
        "B",
        "C",
        "",
        " ",
        None,
        "x" * 254,
        "\N{BICYCLE}" * 254,
        "x" * 255,
    ]
    string_key_columns = (
        "country_code",
        "sales_org_id",
        "prod_cat_id",
        "product_id",
        "line_key",
    )
    return [
        {
            "row_id": row_id,
            "table_name": rng.choice(tables),
            **{column: rng.choice(key_values) for column in string_key_columns},
            **{
                column: rng.choice([None, *range(12)])
                for column in ("customer_id", "date_id", "order_number")
            },
            **{
                column: _maybe_edge_case(rng, "text", _EDGE_CASE_TEXT)
                for column in ("city", "cat_descr", "unit_of_measure")
            },
            "revenue_usd": rng.choice([None, "1.000001", "-20.5"]),
        }
        for row_id in rng.sample(range(-100, 1000), 250)
    ]


def _generate_stored_mart(rng: Random) -> list[dict]:
    """Generate mart rows with dates around reporting period boundaries, multi-date orders and duplicate or null keys."""
    boundaries = [
        date(2022, 1, 1),
        date(2022, 12, 31),
        date(2019, 11, 15),
        date(2020, 2, 29),
        date(2023, 6, 11),
    ]
    dates = [
        None,
        *(
            boundary + timedelta(days=offset)
            for boundary in boundaries
            for offset in (-1, 0, 1)
        ),
    ]
    tables = (
        ["DimDate"] * 3
        + ["FactSales"] * 9
        + ["factsales", "DimCustomer", "DimProduct", "DimSalesOrg"]
    )
    return [
        {
            "row_id": row_id,
            "table_name": rng.choice(tables),
            "order_number": _skewed_choice(rng, [7, None, -3, 0, 8, 2**62]),
            "order_item": rng.choice([None, 10, 20]),
            "sales_org_key": rng.choice([None, *range(80)]),
            **{
                column: rng.choice([None, "A", "B"])
                for column in ("customer_name", "product_name", "sales_org_id")
            },
            "date_key": rng.choice([None, *range(60)]),
            "calendar_date": rng.choice(dates),
            **{
                key: _skewed_choice(rng, [1, 2, 3, None])
                for key in ("sales_key", "customer_key", "product_key")
            },
            "sales_quantity": rng.choice([None, 2, 2**31 - 1]),
            "net_revenue_usd": rng.choice([None, "9.99", "-0.01"]),
        }
        for row_id in rng.sample(range(1000), 600)
    ]


def _generate_stored_vault(rng: Random) -> list[dict]:
    """Generate rows for a few vault tables, with IDs whose sum overflows 64 bits and values in other tables' columns."""
    return [
        {
            "row_id": row_id,
            "table_name": rng.choice(
                ["hubcustomer", "hubdate", "linkfactsales", "satfactsales", "HubDate"]
            ),
            **{
                key: rng.choice([None, 1, 2**63 - 1])
                for key in ("hub_customer_id", "hub_fact_sales_id")
            },
            "customer_id": rng.choice([None, "", "7"]),
            "date_id": rng.choice([None, 20210214]),
            "revenue": rng.choice([None, "9999999999999.999999", "-0.000001"]),
        }
        for row_id in range(-20, 100)
    ]
