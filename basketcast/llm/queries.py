"""Queries that run each corpus operator with its production settings on the full tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.decontamination import flag_contamination
from basketcast.llm.documents import held_out, read_corpus_table
from basketcast.llm.exact_dedup import mark_exact_duplicates
from basketcast.llm.language import LanguageProfiles
from basketcast.llm.lines import remove_boilerplate
from basketcast.llm.lm_scoring import score_documents
from basketcast.llm.packing import tokenize_into_pieces, pack_pieces
from basketcast.llm.secrets import PATTERN_KINDS, find_secrets
from basketcast.llm.simhash import find_near_duplicate_groups
from basketcast.llm.subwords import BYTE_BPE_FILE
from basketcast.llm.token_counts import count_tokens
from basketcast.llm.urls import Rule, apply_url_rules
from basketcast.llm.vocabularies import read_word_pieces, resolve_tokenizer_path

WORD_PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list each document's secrets as `kind:start:end`. `base_sha256` hashes the regex-only matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on an 80% training split."""
    documents = read_corpus_table(spark, input_dir, "documents")
    nearest_profile = LanguageProfiles.fit(documents.filter(~held_out(5))).predict(
        "text"
    )
    predictions = documents.select(
        "doc_id", held_out(5).alias("held_out"), nearest_profile.alias("nearest")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def url_verdicts(spark: SparkSession, input_dir: str, block_list: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the text files at `block_list` (one URL per line)."""
    blocked_urls = spark.read.text(block_list).toDF("url")
    return apply_url_rules(
        read_corpus_table(spark, input_dir, "pages"), blocked_urls, URL_RULES
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def word_piece_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    vocabulary = read_word_pieces(
        resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, input_dir, "documents"), vocabulary)


def texts_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, input_dir, "documents"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def language_model_scores(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document using language models fitted on a 90% training split."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return score_documents(
        documents, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), held_out(10)
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report the matching items."""
    return flag_contamination(
        *(
            read_corpus_table(spark, input_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def packing_plan(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, input_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(read_corpus_table(spark, input_dir, "documents"))
