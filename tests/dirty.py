"""Generate a small landing dataset of edge cases. All names, addresses and corrupted strings are synthetic.

Values are drawn from short lists so that ties, boundary values and collisions are common. Some groups
are large enough to exercise the operators' hot-key code paths.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from random import Random

from tests.support import APR, FEB, JAN, MAR

RUN_TIMESTAMPS = [JAN, FEB, datetime(2024, 2, 15, 2, 0, 0, 123456), MAR, APR]
UNLISTED_RUNS = [datetime(2024, 1, 20), datetime(2024, 5, 1, 2)]

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " plain ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "\\N",
    "\\\\N",
    "line\nfeed",
    "carriage\rreturn\r\n",
    "tab\t#",
    "café",
    "café",
    "\U0001f4e6" * 256,
    "\U0001f4e6" * 257,
    "x" * 1025,
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2000, 1, 1),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 1),
    datetime(2023, 6, 15, 12),
    datetime(2023, 10, 1, 0, 30),
    datetime(2023, 12, 31, 23, 30),
    JAN,
    datetime(2024, 2, 29, 9),
    APR,
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1, 60, 60.000001, 1800, 3600, 5400.000001)
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 0.01 0.25 0.5 -0.5 2.5 2.5 2.5 2.5 -2.5 9.99 25 25.01 999999999999999.99".split(),
    ),
]
MAX_ID = 2**63 - 1

STORE_IDS = [*range(1, 13), MAX_ID]
PRODUCT_IDS = [*range(-2, 88), MAX_ID]
CUSTOMER_IDS = list(range(1, 161))


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate seeded random tables as keyword arguments for ``write_landing``."""
    rng = Random(seed)
    hierarchy_ids = list(range(1, 7))
    return {
        "runs": RUN_TIMESTAMPS,
        "src_country": _generate_hierarchy_level(
            rng, hierarchy_ids, empty_run=RUN_TIMESTAMPS[2]
        ),
        "src_region": _generate_hierarchy_level(rng, hierarchy_ids, hierarchy_ids),
        "src_store": _generate_hierarchy_level(rng, STORE_IDS, hierarchy_ids),
        "src_category": _generate_hierarchy_level(rng, hierarchy_ids),
        "src_subcategory": _generate_hierarchy_level(rng, hierarchy_ids, hierarchy_ids),
        "src_product": _generate_hierarchy_level(rng, PRODUCT_IDS, hierarchy_ids),
        "src_customer": _generate_customers(rng),
        "src_sales": _generate_sales(rng),
        "export_records": _generate_records(rng),
        "dwh_subcategory": _generate_versions(rng, hierarchy_ids * 3),
        "dwh_product": _generate_versions(
            rng, [1] * 90 + rng.choices([*PRODUCT_IDS[:40], 500], k=120)
        ),
    }


def _generate_extracts(
    rng: Random,
    ids: list,
    column_choices: list[list],
    empty_run: datetime | None = None,
) -> list[tuple]:
    """Generate rows without row IDs. Values change between runs, and IDs can disappear, reappear or be duplicated."""
    records = [[source_id, *map(rng.choice, column_choices)] for source_id in ids]
    rows = []
    for run_ts in sorted(RUN_TIMESTAMPS + UNLISTED_RUNS):
        for record in records:
            for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0]):
                for position, values in enumerate(column_choices, 1):
                    if rng.random() < 0.3 / len(column_choices):
                        record[position] = rng.choice(values)
                rows.append((run_ts, *record))
    return [row for row in rows if row[0] != empty_run]


def _assign_row_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    numbered_rows = [
        (row_id, *row) for row_id, row in enumerate(rows, 1) if rng.random() < 0.99
    ]
    numbered_rows += rng.choices(numbered_rows, k=len(numbered_rows) // 8)
    rng.shuffle(numbered_rows)
    return numbered_rows


def _generate_hierarchy_level(
    rng: Random,
    ids: list,
    parent_ids: list | None = None,
    empty_run: datetime | None = None,
) -> list[tuple]:
    column_choices = [[*parent_ids, None, 99], TEXTS] if parent_ids else [TEXTS]
    return _assign_row_ids(rng, _generate_extracts(rng, ids, column_choices, empty_run))


def _generate_customers(rng: Random) -> list[tuple]:
    first_names = [
        None,
        " ",
        "Ana",
        " ANA ",
        "Anna",
        "Äna",
        "äna",
        "Hanna",
        "Jo",
        "Jo\U0001f4e6",
        "Joan",
    ]
    last_names = [
        "",
        "Berg",
        "berg ",
        "Burg",
        "Bergen",
        "de Berg",
        "Li",
        "Lim",
        "y" * 300,
        "y" * 299 + "z",
        *"BCDEFGH",
    ]
    addresses = ["1 Tower Block"] * 20 + [
        " 1 TOWER block",
        "2 Low Road",
        "2 Low Road\t",
        "\\N",
        "",
        None,
    ]
    return _assign_row_ids(
        rng,
        _generate_extracts(
            rng, CUSTOMER_IDS, [first_names, TEXTS, last_names, addresses]
        ),
    )


def _generate_sales(rng: Random) -> list[tuple]:
    timestamps = [
        timestamp + offset for timestamp in TIMESTAMPS for offset in OFFSETS
    ] + [None] * 5
    column_choices = [
        STORE_IDS + [1] * 6 + [99],
        PRODUCT_IDS[:12] + [1] * 6 + [MAX_ID, 999],
        CUSTOMER_IDS[:30] + [1] * 15 + [None] * 10 + [999],
        timestamps,
        [None, -1, 0, 1, 1, 1, 2, 3, MAX_ID],
        AMOUNTS,
        AMOUNTS,
    ]
    rows = _generate_extracts(
        rng, [*range(-5, 400), MAX_ID] + [None] * 20, column_choices
    )
    # Add large receipts in which any product pair co-occurs only a few times, to limit the number of itemsets.
    sale_ids = count(1000)
    for receipt_index in range(4):
        for product_id in rng.sample(PRODUCT_IDS, 80):
            rows.append(
                (
                    APR,
                    next(sale_ids),
                    2,
                    product_id,
                    None,
                    datetime(2023, 3, 1 + receipt_index),
                    1,
                    Decimal(2),
                    None,
                )
            )
    for day, product_id in enumerate(PRODUCT_IDS * 2):
        rows.append(
            (
                APR,
                next(sale_ids),
                3,
                product_id,
                2,
                datetime(2023, 5, 1) + timedelta(day),
                1,
                Decimal(day),
                None,
            )
        )
    return _assign_row_ids(rng, rows)


def _generate_versions(rng: Random, natural_keys: list[int]) -> list[tuple]:
    """Generate SCD Type 2 versions that are mostly near-contiguous, with gaps, overlaps and invalid values mixed in."""
    rows, latest_by_key = [], {}
    for surrogate_key, natural_key in enumerate(natural_keys, 1):
        parent_key, text, valid_from = latest_by_key.get(
            natural_key, (None, None, None)
        )
        if valid_from is None or rng.random() < 0.3:
            parent_key, text, valid_from = (
                rng.choice([*range(1, 21), None]),
                rng.choice(TEXTS[:5]),
                rng.choice(TIMESTAMPS),
            )
        valid_from += rng.choice(OFFSETS)
        valid_to = rng.choice(
            [
                None,
                valid_from,
                rng.choice(TIMESTAMPS),
                *(valid_from + timedelta(days) for days in (1, 9, 30)),
            ]
        )
        latest_by_key[natural_key] = (parent_key, text, valid_to)
        is_current = rng.choice([valid_to is None] * 5 + [True, False, None])
        rows.append(
            (
                surrogate_key,
                natural_key,
                parent_key,
                text,
                rng.choice([valid_from] * 15 + [None]),
                valid_to,
                is_current,
            )
        )
    return rows


def _generate_records(rng: Random) -> list[tuple]:
    integers = [
        "",
        "\\N",
        "-0",
        "007",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "9" * 18,
        "9" * 19,
        "٣",
        '"1"',
        "-",
    ]
    amounts = [*integers, "1.", ".5", "-1.5", "1.234", "9" * 18 + ".99", "NaN"]
    timestamps = [
        "",
        "\\N",
        "2023-10-01 00:30:00",
        "2024-02-29 23:59:59.999999",
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.",
        "2023-01-01 10:00:00.1234567",
        "2023-1-1 10:00:00",
        "0001-01-01 00:00:00",
    ]
    valid_fields = ["1", "2", "3", "4", "2023-05-17 09:41:07.000", "5", "6.50", "0.5"]
    edge_cases = [
        integers,
        integers,
        integers,
        integers,
        timestamps,
        integers,
        amounts,
        amounts,
    ]
    variants = [
        [*valid_fields[:i], value, *valid_fields[i + 1 :]]
        for i, values in enumerate(edge_cases)
        for value in values
    ]
    sales = [
        ",".join(fields)
        for fields in (
            *variants,
            valid_fields,
            valid_fields,
            valid_fields[1:],
            [*valid_fields, ""],
            [],
        )
    ]
    fragments = [
        "",
        "\\N",
        "\\\\N",
        "N",
        "a\\,b",
        "\\\\",
        "x\\\ny",
        ' "q" ',
        "\\\U0001f4e6" * 256,
        "z" * 257,
        "\\",
        ",",
    ]
    customers = [
        ",".join(
            [rng.choice(integers + ["7", "\\7"] * 9), *rng.choices(fragments, k=4)]
        )
        for _ in range(400)
    ]
    rows = [
        *(("SALES", f"sales_{rng.randrange(60)}", text) for text in sales),
        *(("CUSTOMER", "customers", text) for text in customers),
        ("sales", "other", ",".join(valid_fields)),
    ]
    return [(record_id, *row) for record_id, row in enumerate(rows, 1)]
