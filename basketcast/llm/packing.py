"""Best-fit sequence packing: pack whole documents into training sequences, splitting only those that exceed capacity."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.batches import prefer_small_batches, iter_text_slices
from basketcast.llm.bin_packing import pack_sizes
from basketcast.llm.subwords import SubwordEncoder, read_byte_bpe
from basketcast.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECES_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). Only documents longer than `capacity` are split, and only the
    first piece may be shorter than `capacity`. `ids` holds little-endian uint32 token ids, and `start` is the
    piece's token offset within the document.

    A null or empty text yields one piece containing only `eos_id`. Texts are never truncated. Every row is
    treated as a document, even if its id is null or duplicated; empty input yields no pieces. Other columns
    are ignored.
    """
    prefer_small_batches(documents.sparkSession)
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_byte_bpe(tokenizer_path)
    )

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        ids += eos_id.to_bytes(_ID_BYTES, "little")
        end_offsets = reversed(range(len(ids) // _ID_BYTES, 0, -capacity))
        for piece_index, (start, end) in enumerate(pairwise([0, *end_offsets])):
            yield doc_id, piece_index, start, end - start, ids[
                start * _ID_BYTES : end * _ID_BYTES
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(broadcast_vocabulary.value)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                encoded = zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder.encode_texts(texts).to_pylist(),
                )
                pieces = [
                    piece for document in encoded for piece in split_document(*document)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _PIECES_ARROW_TYPE)
                )

    return documents.select("doc_id", "text").mapInArrow(tokenize_batches, _PIECES_DDL)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Bin-pack pieces contiguously into few sequences, assigning each row a `sequence_id` and an `offset`.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, so no source or document causes skew
    and each shard follows the corpus's length distribution. Within a shard, provably dominant sequences are
    fixed first, and best fit packs the rest. Only lengths are sent to the packing tasks. A piece that fills
    a whole sequence skips packing and is never shuffled.

    Every row, including duplicates, is placed exactly once and keeps its columns; existing `sequence_id` and
    `offset` columns are overwritten. Raises ValueError if a `length` is null or outside [1, `capacity`].
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    indexed = materialize(rows.withColumn("slot", F.monotonically_increasing_id()))
    lengths = indexed.select("slot", "row.length")
    n_pieces, n_valid = lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        slots_by_length = defaultdict(list)
        for slot, length in sorted(
            zip(shard["slot"].to_pylist(), shard["length"].to_pylist()), reverse=True
        ):
            slots_by_length[length].append(slot)
        columns = {"slot": [], "sequence_id": [], "offset": []}
        for sequence in pack_sizes(shard["length"].to_pylist(), capacity):
            sequence_slots = [slots_by_length[length].pop() for length in sequence]
            columns["slot"] += sequence_slots
            columns["sequence_id"] += sequence_slots[:1] * len(sequence_slots)
            columns["offset"] += accumulate(sequence[:-1], initial=0)
        return pa.table(columns)

    shard_id = F.pmod(
        F.xxhash64("slot"), F.lit(max(math.ceil(n_pieces / pieces_per_shard), 1))
    )
    shards = (
        lengths.filter(F.col("length") < capacity)
        .withColumn("shard", shard_id)
        .groupBy("shard")
    )
    assignments = shards.applyInArrow(
        pack_shard, "slot bigint, sequence_id bigint, offset bigint"
    )
    is_full = F.col("row.length") == capacity
    full_pieces = indexed.filter(is_full).withColumns(
        {"sequence_id": F.col("slot"), "offset": F.lit(0).cast("long")}
    )
    packed = indexed.filter(~is_full).join(assignments.hint("shuffle_hash"), "slot")
    return packed.unionByName(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Returns (sequence_id, doc_ids, lengths, ids). `lengths` gives the document boundaries for the attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
