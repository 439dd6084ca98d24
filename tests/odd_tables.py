"""Small synthetic tables that satisfy key constraints and fill other columns with edge cases.

All data is generated for the tests, including the deliberately malformed CSV lines.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import MISSING_DAY_SENTINEL, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
}

EDGE_CASE_CATEGORIES = (
    None,
    "nan",
    "NaN",
    "",
    "XNA",
    "Shop",
    "shop",
    "Shop ",
    "a.b, `c` (d/e)",
    'say "hi"',
    "it's \\n",
    "${spark.master}",
    "{x}",
    "Crédit",
    "Crédit",
    "ｚ",
    "\U0001f3e0",
    "long " * 80,
)

SKEWED_APPLICANT_ID = 7

_TPCH_SCHEMAS = {
    "customer": {"c_custkey": "bigint"},
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
    },
    "lineitem": {"l_orderkey": "bigint", "l_returnflag": "string"},
}

# Key values for tables whose first column is unique; a row count for all other tables.
_TABLE_KEYS = {
    "application_train": [-3, *range(1, 120)],
    "application_test": [0, *range(120, 150), 2**60],
    "bureau": list(range(200)),
    "bureau_balance": 600,
    "previous_application": list(range(200)),
    "pos_cash_balance": 400,
    "installments_payments": 700,
    "credit_card_balance": 300,
    "model_scores": 400,
    "holdout_scores": 5000,
    "customer": list(range(30)),
    "orders": list(range(60)),
    "lineitem": 150,
}

_COLUMN_VALUE_POOLS = {
    "target": (0, 0, 0, 0, 1, 1, None),
    "code_gender": ("F", "F", "M", "M", "XNA", "xna", "nan", None),
    "credit_active": ("Closed", "Closed", "closed", "Closed ", "Active", "nan", None),
    "status": ("0", "1", "2", "5", "C", "c", "X", "1 ", "nan", None),
    "name_contract_status": (
        "Approved",
        "Refused",
        "APPROVED",
        " Refused",
        "a.`b`",
        "nan",
        None,
    ),
    "model_name": ("m1", "m2", "m3", "m4", "m5", "m6", "m7", "M1", "m.8"),
    "fold": (1, 2, 3, 0, None),
    "cnt_children": (-1, 0, 2, None),
    "days_loaded": (-900, -365, -364, -30, -29, 0),
    "o_orderstatus": ("F", "f", "O", None),
    "l_returnflag": ("R", "r", "N", None),
    "o_custkey": (None, *range(5, 35)),
    "l_orderkey": tuple(range(10, 70)),
    "sk_id_prev": tuple(range(100, 220)),
    "sk_id_bureau": (None, *[3] * 50, *range(100, 220)),
}

_EDGE_CASE_FIELDS = (
    *(
        "",
        "NA",
        "N/A",
        "NaN",
        "nan",
        "null",
        "NULL",
        '""',
        '"NA"',
        "Null",
        " 1",
        "1 ",
        "+7",
        "-0",
    ),
    *(
        "1.",
        ".5",
        ".",
        "1e3",
        "1E-2",
        "1e999",
        "1d",
        "0x10",
        "inf",
        "Infinity",
        "١",
        "7\n",
    ),
    *(
        '"12"',
        '"1,000"',
        '"a ""b"""',
        '"open',
        'a"b',
        '"a"b',
        "9" * 18,
        "9" * 19,
        "a,b",
    ),
)


def write_table(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the table's declared schema; omitted columns are null."""
    column_types = {**SCHEMAS, **_TPCH_SCHEMAS}[name]
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / (file_name or f"{name}.parquet")
    )


def write_edge_case_tables(folder: Path, seed: int = 11) -> None:
    """Generate and write edge-case data for every input table."""
    rng = random.Random(seed)
    for name in _TABLE_KEYS:
        write_table(folder, name, generate_edge_case_rows(name, rng))
    write_table(folder, "bureau_csv_lines", _generate_raw_lines(rng))
    drop_list = [
        "target",
        "flag_mobil",
        "flag_mobil",
        "FLAG_EMAIL",
        "no_such_feature",
        "cc_count",
    ]
    drop_list += [
        "occupation_type_shop",
        "buro_credit_type_a.b, `c` (d/e)_mean",
        "flag_document_2",
    ]
    write_table(
        folder, "feature_drop_list", [{"feature_name": name} for name in drop_list]
    )


def generate_edge_case_rows(name: str, rng: random.Random) -> list[dict]:
    """Generate shuffled rows for a table, including duplicates if it has no unique key."""
    column_types = {**SCHEMAS, **_TPCH_SCHEMAS}[name]
    keys_or_count = _TABLE_KEYS[name]

    def generate_row() -> dict:
        return {
            column: _random_value(name, column, dtype, rng)
            for column, dtype in column_types.items()
        }

    if isinstance(keys_or_count, list):
        rows = [
            generate_row() | {next(iter(column_types)): key} for key in keys_or_count
        ]
    else:
        rows = [generate_row() for _ in range(keys_or_count)]
        rows += rng.sample(rows, keys_or_count // 10)
        rows += [
            row | {"days_loaded": 0} for row in rng.sample(rows, keys_or_count // 10)
        ]
    rng.shuffle(rows)
    return rows


def _random_value(table: str, column: str, dtype: str, rng: random.Random) -> object:
    if column == "sk_id_curr" and table == "model_scores":
        return rng.choice([None, *range(120, 142)])
    if column == "sk_id_curr":
        return rng.choice([None, *[SKEWED_APPLICANT_ID] * 70, *range(20, 160)])
    if column in _COLUMN_VALUE_POOLS:
        return rng.choice(_COLUMN_VALUE_POOLS[column])
    if dtype == "string":
        return rng.choice(random.Random(column).sample(EDGE_CASE_CATEGORIES, 5))
    if dtype == "int":
        return rng.choice([0, 0, 0, 1, *[None] * 8])
    if column == "score":
        return rng.choice(
            [None, math.nan, 0.0, 0.25, 1.5, -0.5, *(rng.random() for _ in range(9))]
        )
    numbers = [
        0,
        0,
        1,
        -1,
        -90,
        -365,
        MISSING_DAY_SENTINEL,
        rng.randrange(-800, 800),
        rng.randrange(5000),
    ]
    if dtype == "bigint":
        return rng.choice([None, *numbers])
    return rng.choice([None, math.nan, 0.1, rng.uniform(-50, 50), *map(float, numbers)])


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        fields = [
            str(rng.randrange(180, 230)),
            *(str(rng.randrange(-2, 2)) for _ in range(15)),
        ]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            fields[rng.randrange(16)] = rng.choice(_EDGE_CASE_FIELDS)
        return ",".join(fields[: rng.choice([0, 1, 9, *[16] * 12])])

    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": generate_line()}
        for file_id, count in {1: 500, 2: 30, 3: 4, 4: 1}.items()
        for line_no in [1, *rng.sample(range(2, 4 * count), count - 1)]
    ]
    long_line = '300,1,"' + 'x"",' * 20_000 + '"'
    lines.append({"file_id": 5, "line_no": 2**40, "line_text": long_line})
    lines.append({"file_id": 6, "line_no": 2, "line_text": "," * 50_000})
    rng.shuffle(lines)
    return lines
