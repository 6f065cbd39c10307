"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
SYLLABLES = {
    "aa": "ka ri mo ta lu ne si po ha ku".split(),
    "bb": "sch ung ter ein lich ber ö ge keit tz".split(),
    "cc": "ко ни ста ро вы же лю да пре зу".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12 345 -- !",
    "one",
    "Two  WORDS",
    "\nÉcole\u00a0İi ß\u2003漢字 😀 e\u0301\x00\x1c end \r\n",
    "it's  a\n\n test <|endoftext|>  <|endoftext|>x\u00a0 <|endoftext|> 'll \u3000y\x85 z",
    "x" * 30_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row run slot length words lines position fingerprint removed repeat possible rule a.b".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame from `rows` with the `CONFLICTING_COLUMNS` appended."""
    rows = make_arrow_table(table_name, rows)
    for column in CONFLICTING_COLUMNS:
        rows = rows.append_column(column, pa.array([column] * len(rows), pa.string()))
    return spark.createDataFrame(rows)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with edge-case and very long texts, null ids, a duplicate row and one id with two texts."""
    rows = [
        (900 + i, text, "aa", "odd")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(900, 30_000)])
    ]
    duplicate_row = (950, generate_text(950, 40), "aa", None)
    id_edge_cases = [
        (None, generate_text(951, 40)),
        (None, generate_text(952, 40)),
        (953, generate_text(953, 40)),
        (953, generate_text(954, 40)),
    ]
    return [*rows, duplicate_row, duplicate_row, *id_edge_cases, (None, None)]


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as sorted tuples, for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
