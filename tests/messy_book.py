"""Generate a small banking dataset with frequent data quality issues and edge cases.

All data is synthetic, including the corrupted lines. Values are drawn from short lists to produce
duplicate keys, tied timestamps and amounts that fall exactly on thresholds.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from tallyhouse.sources.catalog import EXTRACTS, Table

HOT_ACCOUNT = 5
KNOWN_ACCOUNTS = [-3, 0, 1, 2, 3, 4, HOT_ACCOUNT, 6, 7, 10, 15, 2**40]
REFERENCED_ACCOUNTS = [*KNOWN_ACCOUNTS, *[HOT_ACCOUNT] * 6, 98, 99]
DISTRICTS = [-1, 0, 1, 2, 10]

MALFORMED_DATES = [
    *(
        "?",
        "",
        "221231",
        "2023-1-05",
        " 2023-01-05",
        "2023-01-05\t",
        "2023-01-5T",
        "+023-01-05",
    ),
    *(
        "2023-02-29",
        "2022-02-30",
        "0000-00-00",
        "0000-01-01",
        "2023-13-01",
        "２０２３-01-05",
    ),
    *("31.12.2022", "30.02.2023", "2022-12-31 00:00:00", "2022-12-31 00:00:01"),
]
EDGE_DATES = [
    "2020-02-29",
    "2023-01-31",
    "2023-07-04",
    "2023-12-31",
    "2024-01-01",
    "2024-03-15",
]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    10.004,
    100.0,
    100.01,
    0.0,
    -25.5,
    0.004,
    1.005,
    -2.675,
    1e7,
    9000.0,
]
TYPES = [*["DEBIT"] * 6, *["PRIJEM"] * 3, "PRJIEM", "prjiem", "PRJIEM ", " DEBIT"]
OPERATIONS = ["CASH", "CASH", "CARD", "TRANSFER", "ORDER", "ORDER", "PRJIEM", "cash"]
PURPOSES = [
    *["RENT", "LOAN", "FEE", "GOODS", "INTEREST"] * 12,
    *("rent", " LOAN", "LAON", "FEEE", "", " ", "\t", " ", "unlabelled", "TRAVEL"),
    *('a;b "c"', '"', "back\\slash;\\", "žluť 🧾", "x" * 5000),
]

Choices = Sequence | Callable[[], object]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    rng = random.Random(seed)

    def generate_date() -> str:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_DATES + EDGE_DATES)
        return str(date(2023, 3, 1) + timedelta(days=rng.randrange(0, 300, 3)))

    transaction = {
        "trans_id": range(-5, 1200),
        "account_id": REFERENCED_ACCOUNTS,
        "date": generate_date,
        "type": TYPES,
        "operation": OPERATIONS,
        "amount": AMOUNTS,
        "balance": [-100.0, -0.004, 0.0, 10.0, 20.0, 90.0, 100.0, 110.0, 1234.565],
        "k_symbol": PURPOSES,
        "branch": ["B1", "B2", "b1", ""],
        "bank": ["OWN", "OWN", "AB", "AB", "own"],
        "account": [0, 1, 2, HOT_ACCOUNT, 7, 99],
    }
    deposit = {
        "type": ["PRIJEM", "PRJIEM"],
        "operation": ["CASH"],
        "amount": [9e3, 9999.99, 1e4],
    }
    account = {
        "account_id": [*KNOWN_ACCOUNTS, 50, 51, 52],
        "district_id": DISTRICTS,
        "frequency": ["MONTHLY", "WEEKLY", "monthly"],
        "date": generate_date,
    }
    tables = {
        "accounts": _generate_rows(rng, 32, account),
        "transactions": _generate_rows(rng, 2000, transaction)
        + _generate_rows(rng, 200, transaction | deposit),
        "transaction_feed": _generate_feed(rng, transaction),
        "account_updates": _generate_updates(
            rng, account | {"account_id": [*REFERENCED_ACCOUNTS[3:], 60]}
        ),
        **_generate_product_tables(rng, generate_date),
    }
    return tables | {"extract_lines": _generate_raw_lines(rng, tables)}


def _generate_rows(
    rng: random.Random, count: int, columns: dict[str, Choices]
) -> list[dict]:
    def sample_value(choices: Choices) -> object:
        if rng.random() < 0.06:
            return None
        return choices() if callable(choices) else rng.choice(choices)

    rows = [
        {name: sample_value(choices) for name, choices in columns.items()}
        for _ in range(count)
    ]
    return _with_duplicates(rng, [*rows, dict.fromkeys(columns)])


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_product_tables(
    rng: random.Random, generate_date: Callable[[], str]
) -> dict[str, list[dict]]:
    birth_dates = [
        "1900-01-01",
        "1983-06-14",
        "2003-09-03",
        "1992-02-29",
        "2012-01-01",
        "2030-01-01",
        "?",
    ]
    table_specs = {
        "cards": {
            "card_id": range(20),
            "disp_id": range(45),
            "type": ["BASIC", "YOUTH", "PREMIUM", "basic"],
            "issued": generate_date,
        },
        "clients": {
            "client_id": range(-2, 30),
            "gender": ["F", "M", "f", " M"],
            "birth_date": birth_dates,
            "district_id": [*DISTRICTS, 77],
        },
        "dispositions": {
            "disp_id": range(40),
            "client_id": range(-2, 33),
            "account_id": [*REFERENCED_ACCOUNTS, *range(20, 35)],
            "type": ["OWNER", "OWNER", "USER", "owner"],
        },
        "districts": {
            "district_id": [*DISTRICTS[1:], *range(20, 30)],
            "a2": ["Alpha", "Beta"],
            "a3": ["north", "south", "South", "žižkov"],
            **{f"a{number}": range(1000) for number in range(4, 15)},
            "a15": [3],
            "a16": [None],
        },
        "loans": {
            "loan_id": range(120),
            "account_id": REFERENCED_ACCOUNTS,
            "date": generate_date,
            "amount": [1200.0, 1200.0, 600.5, 5000.0, 0.0, -10.0],
            "duration": [-1, 0, 1, 6, 12, 12, 60],
            "payments": [100.0, 105.555, 0.0, -3.0, 2500.0],
            "status": ["A", "B", "C", "D", "d", "B "],
        },
        "orders": {
            "order_id": range(30),
            "account_id": REFERENCED_ACCOUNTS,
            "bank_to": ["OWN", "AB", "own"],
            "account_to": [0, 1, 2, 7],
            "amount": AMOUNTS,
            "k_symbol": PURPOSES,
        },
    }
    return {
        name: _generate_rows(rng, 90 if name == "loans" else 40, spec)
        for name, spec in table_specs.items()
    }


def _generate_feed(rng: random.Random, transaction: dict[str, Choices]) -> list[dict]:
    overrides = {
        "trans_id": range(150),
        "account": [1, HOT_ACCOUNT],
        "amount": AMOUNTS[:6],
    }
    messages = []
    for feed_id, payload in enumerate(
        _generate_rows(rng, 900, transaction | overrides)
    ):
        offset = timedelta(
            minutes=15 * rng.randrange(-40, 40), microseconds=rng.choice([0, 0, 1])
        )
        posted_at = (
            datetime(rng.choice([1970, 2024, 2024, 2024]), 1, 1, tzinfo=UTC) + offset
        )
        delay = timedelta(
            hours=rng.choice([0, 2, 2, 50]), microseconds=rng.choice([0, 1])
        )
        envelope = {
            "feed_id": feed_id,
            "posted_at": posted_at,
            "received_at": posted_at + delay,
        }
        messages.append(payload | envelope | {"change_kind": rng.choice("IIIIIIUDd")})
    return _with_duplicates(rng, messages)


def _generate_updates(rng: random.Random, account: dict[str, Choices]) -> list[dict]:
    updates = []
    for update_id, payload in enumerate(
        _generate_rows(rng, 110, account | {"district_id": [1, 1, 2]})
    ):
        offset = timedelta(
            days=9 * rng.randrange(30), microseconds=rng.choice([-1, 0, 0, 1])
        )
        envelope = {
            "update_id": update_id,
            "changed_at": datetime(2023, 3, 1, tzinfo=UTC) + offset,
        }
        updates.append(payload | envelope | {"change_kind": rng.choice("UUUUDDd")})
    return _with_duplicates(rng, updates)


def _generate_raw_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    chunks = [("notes.txt", 1, ["a;b", "1;2;3"]), ("card.csv", 9, ["", " \t"])]
    for name, table in EXTRACTS.items():
        names = table.columns
        headers = [
            names,
            [f'"{column.upper()}"' for column in names],
            names[::-1],
            names[:-1],
        ]
        for chunk_id, header in enumerate(
            map(";".join, rng.sample(headers, 3)), start=-1
        ):
            body = [
                _format_raw_line(rng, table, row)
                for row in rng.sample(tables[name], 25)
            ]
            body += ["", "  ", header, ";", "#1;2"]
            leading_blanks = rng.choice([[], ["", " "]])
            chunks.append(
                (
                    table.file_name,
                    chunk_id,
                    [*leading_blanks, header, *rng.sample(body, len(body))],
                )
            )
    chunks.append(("loan.csv", 8, [";".join(EXTRACTS["loans"].columns)]))

    lines = [
        {
            "file_name": file_name,
            "chunk_id": chunk_id,
            "line_no": 1 + i // 2,
            "line_text": text,
        }
        for file_name, chunk_id, texts in chunks
        for i, text in enumerate(texts)
    ]
    return rng.sample(
        [line | {"line_id": i} for i, line in enumerate(lines)], len(lines)
    )


def _format_raw_line(rng: random.Random, table: Table, row: dict) -> str:
    numeric_edge_cases = {
        "int": ["?", "012", "+7", "11.0", " 7", "2147483648", '"5"', '""'],
        "bigint": [
            "?",
            "012",
            "+7",
            "11.0",
            " 7",
            "9223372036854775808",
            '"5"',
            '""',
            "-",
        ],
        "double": ["?", "1,5", "1.5E+3", ".5", "5.", '"2.5"', '""', "1e"],
    }
    fields = []
    for column, dtype in table.types.items():
        text = "" if row[column] is None else str(row[column]).replace("\\", "/")
        if dtype != "string" and rng.random() < 0.08:
            text = rng.choice(numeric_edge_cases[dtype])
        elif ";" in text or '"' in text or rng.random() < 0.1:
            text = '"' + text.replace('"', '\\"') + '"'
        fields.append(text)
    return ";".join(rng.choice([fields] * 8 + [fields[:2], [*fields, "extra", ""]]))
