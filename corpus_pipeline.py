"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` holds the
input tables. All but the last preserve the columns of `docs`, including extra columns with any name. Nulls,
duplicate rows and empty tables are handled as defined by the operators in `basketcast.llm`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.decontamination import drop_contaminated
from basketcast.llm.documents import WHITESPACE, read_corpus_table
from basketcast.llm.language import LanguageProfiles, filter_by_language_score
from basketcast.llm.lines import remove_boilerplate
from basketcast.llm.packing import tokenize_into_pieces, pack_pieces
from basketcast.llm.simhash import drop_near_duplicates
from basketcast.llm.subwords import BYTE_BPE_FILE
from basketcast.llm.vocabularies import resolve_tokenizer_path
from basketcast.session import build_session
from basketcast.sources.workspace import Workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including null text and text without letters.

    If the corpus has no labelled text, all documents are dropped.
    """
    return filter_by_language_score(docs, LanguageProfiles.fit(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, drop documents left blank as a result, and update `n_chars`.

    The first occurrence of each line is kept, so one copy of a widely duplicated article reaches the next stage.
    """
    cleaned = remove_boilerplate(docs, keep_first=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{WHITESPACE}]")
    return cleaned.filter(should_keep).select(row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table, allowing for a few substituted words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its training sequence position."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_BPE_FILE))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each result is saved as Parquet under its stage name and read back for the next stage. Rerunning with the
    same `output_dir` resumes after the last completed stage. It defaults to a new shared scratch directory.
    """
    output = Workspace(spark, output_dir)
    output.resume("corpus_pipeline", input_dir=str(sf_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = output.stage(name, partial(stage_fn, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="receives one table per stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input_dir, args.output_dir)


if __name__ == "__main__":
    main()
