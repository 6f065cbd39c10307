"""Small input tables for the tests. All rows, names and malformed lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcast.sources import schemas

SCHEMAS = {
    "basket_orders": schemas.ORDERS,
    "prior_lines": schemas.LINES,
    "train_lines": schemas.LINES,
    "products": schemas.PRODUCTS,
    "aisles": schemas.AISLES,
    "departments": schemas.DEPARTMENTS,
    "product_vectors": schemas.VECTORS,
    "main_scores": schemas.SCORES,
    "second_scores": schemas.SCORES,
    "csv_rows": schemas.CSV_ROWS,
}

# Order IDs are not chronological. User 2 has only zero-day gaps, user 3 has no reorders, and product 30 has no prior purchases.
SAMPLE_TABLES = {
    "basket_orders": [
        (105, 1, "prior", 1, 0, 23, None),
        (101, 1, "prior", 2, 0, 8, 7.0),
        (109, 1, "prior", 3, 3, 10, 3.0),
        (103, 1, "prior", 4, 3, 22, 14.0),
        (107, 1, "train", 5, 1, 1, 5.0),
        (202, 2, "prior", 1, 2, 9, None),
        (201, 2, "prior", 2, 2, 18, 0.0),
        (203, 2, "test", 3, 2, 20, 0.0),
        (301, 3, "prior", 1, 6, 12, None),
        (302, 3, "train", 2, 1, 12, 30.0),
    ],
    "prior_lines": [
        (101, 11, 1, 0),
        (101, 12, 2, 0),
        (101, 10, 3, 1),
        (103, 20, 1, 1),
        (103, 10, 2, 1),
        (105, 10, 1, 0),
        (105, 20, 2, 0),
        (109, 10, 1, 1),
        (201, 20, 1, 0),
        (201, 10, 2, 1),
        (202, 10, 1, 0),
        (301, 12, 1, 0),
        (301, 10, 2, 0),
    ],
    "train_lines": [(107, 10, 1, 1), (107, 30, 2, 0), (302, 30, 1, 0)],
    "products": [
        (10, "milk", 1, 1),
        (11, "yogurt", 1, 1),
        (12, "cheese", 2, 1),
        (20, "apple", 3, 2),
        (30, "pear, ripe", 3, 2),
    ],
}

_ORDER_HEADER = ",".join(schemas.ORDERS.names)
EDGE_CASE_FILES = {
    "orders/1.csv": [
        _ORDER_HEADER,
        "7,1,prior,1,0,9,",
        "5000000001,1,train,2,6,23,7.5",
        "",
        None,
        _ORDER_HEADER,
        "8,1,Prior,1,0,9,",
        "9, 1,prior,1,0,9,",
        "10,1,prior,1,0,9,3.",
        "11,1,prior,1,0,9,3 ",
        "١٢,1,prior,1,0,9,",
        "1234567890123456789,1,prior,1,0,9,",
        "13,1,prior,1,0,9",
    ],
    "orders/2.csv": [
        "depot,user_id,order_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order",
        "north,2,7,test,4,1,8,2",
        ",3,007,prior,5,1,8,",
    ],
    "orders/3.csv": [f"{_ORDER_HEADER},order_id", "14,1,prior,1,0,9,,14"],
    "orders/4.csv": [None, "15,1,prior,1,0,9,"],
    "lines/1.csv": [
        "order_id,product_id,add_to_cart_order,reordered",
        "7,1,1,0",
        "7,1,1,0",
        "7,2,2,2",
        "7;3;3;1",
    ],
    "lines/2.csv": [
        "reordered,add_to_cart_order,product_id,order_id",
        "0,01,1,7",
        "1,1,1,7",
        '"1",1,1,7',
        "1,1,-1,7",
    ],
    "lines/3.csv": ["ORDER_ID,product_id,add_to_cart_order,reordered", "8,1,1,0"],
    "products/1.csv": [
        '"product_id",product_name,aisle_id,department_id',
        '1,"pear, ""ripe""",1,1',
        '"2", back\\slash ,"",',
        '3,"",77,1',
        '4,"open,1,1',
        '5,in"side,1,1',
        '6,"closed" early,1,1',
        '7,"' + 'é"",\u0085' * 3000 + '",2,2',
        ",nameless,1,1",
        "8,short,1",
    ],
}


def to_arrow(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write each input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(rows_by_table.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def csv_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables for 60 users with far more data quality violations than real data would have."""
    rng = random.Random(seed)
    orders = _make_edge_case_orders(rng)
    prior_ids, train_ids, target_ids = (
        [
            order[0]
            for order in orders
            if (order[2] in eval_sets) != (rng.random() < 0.1)
        ]
        + [orphan_id]
        for eval_sets, orphan_id in (
            (["prior"], 1),
            (["train"], 2),
            (["train", "test"], 2),
        )
    )
    vectors = [
        (product, [rng.uniform(-1, 1) for _ in range(32)]) for product in range(1, 15)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 31,
        [0.5] * 33,
        [None] * 32,
        [math.nan] * 32,
        [math.inf] + [0.0] * 31,
    ]
    catalog_values = ([" pad ", None, 'a "b", c'], [1, 2, 3, 9, None], [1, 2, 9, None])
    return {
        "basket_orders": orders,
        "prior_lines": _add_duplicates(rng, _odd_lines(rng, prior_ids)),
        "train_lines": _add_duplicates(rng, _odd_lines(rng, train_ids)),
        "main_scores": _add_duplicates(rng, _make_edge_case_scores(rng, target_ids)),
        "second_scores": _add_duplicates(
            rng, _make_edge_case_scores(rng, target_ids[3:])
        ),
        "products": [
            (product, *map(rng.choice, catalog_values))
            for product in [*range(1, 21), 40, 41]
        ],
        "aisles": [(1, "fruit"), (2, "fruit"), (3, None), (4, "empty")],
        "departments": [(1, "fresh"), (2, None)],
        "product_vectors": vectors + list(enumerate(invalid_vectors, start=15)),
        "csv_rows": csv_rows(EDGE_CASE_FILES),
    }


def _make_edge_case_orders(rng: random.Random) -> list[tuple]:
    orders = []
    for user in range(1, 61):
        order_numbers = sorted(
            max(n + rng.choice([0, 0, 0, 0, -1, 2]), 1)
            for n in range(1, rng.randint(2, 9))
        )
        for position, order_number in enumerate(order_numbers, start=1):
            is_target = (position == len(order_numbers)) != (rng.random() < 0.08)
            gap = (
                None
                if (order_number == 1) != (rng.random() < 0.1)
                else float(rng.randint(0, 30) * (user % 9 > 0))
            )
            eval_set = rng.choice(["train", "train", "test"]) if is_target else "prior"
            orders.append(
                (
                    user,
                    eval_set,
                    order_number,
                    rng.randint(0, 6),
                    rng.randint(0, 23),
                    gap,
                )
            )
    rng.shuffle(orders)
    return [(5_000_000_000 + index, *order) for index, order in enumerate(orders)]


def _odd_lines(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    return [
        (
            order,
            product,
            max(position + rng.choice([0, 0, 0, 0, -1, 2]), 1),
            rng.randint(0, 1),
        )
        for order in order_ids
        for position, product in enumerate(_random_basket(rng, 8), start=1)
    ]


def _make_edge_case_scores(rng: random.Random, order_ids: list[int]) -> list[tuple]:
    edge_values = [
        None,
        math.nan,
        -0.1,
        1.5,
        0.0,
        0.0,
        0.5,
        0.5,
        1.0,
        0.01,
        3 / 98,
        21 / 98,
    ]
    return [
        (
            order,
            product,
            rng.choice(edge_values) if rng.random() < 0.3 else rng.random() ** 3,
        )
        for order in order_ids
        for product in _random_basket(rng, 16)
    ]


def _random_basket(rng: random.Random, max_size: int) -> list[int]:
    return list(
        dict.fromkeys(
            1 + int(24 * rng.random() ** 2) for _ in range(rng.randint(1, max_size))
        )
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows
