"""Train the attention model on all training tokens using iterative parameter mixing (McDonald et al., 2010).

Documents are assigned to phases that grow eightfold in size. In each phase, every task trains a copy of
the current model on its partition, and Spark averages the weight updates. The small early phases bring
all tasks close to the same solution, which makes averaging valid. Only the model is broadcast and
collected, and its size is fixed by the tokenizer.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.arrays import to_lists, to_matrix
from basketcast.llm.attention import AttentionModel, ModelShape
from basketcast.llm.batches import SLICE_BYTES, split_by_size, get_bytes_and_offsets

_FIRST_PHASE_DOCUMENTS = 1000
_PHASE_GROWTH_FACTOR = 8


def smallest_id_dtype(vocab_size: int) -> str:
    """Return the narrowest NumPy dtype (uint16 or uint32) that holds IDs below `vocab_size`."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def iter_id_slices(
    encoded: pa.Array, vocab_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token IDs, document offsets) in slices of whole documents."""
    data, byte_offsets = get_bytes_and_offsets(encoded.cast(pa.binary()))
    ids = data.view(smallest_id_dtype(vocab_size))
    for rows in split_by_size(np.diff(byte_offsets), SLICE_BYTES):
        offsets = byte_offsets[rows.start : rows.stop + 1] // ids.itemsize
        yield ids[offsets[0] : offsets[-1]], offsets - offsets[0]


def count_phases(n_documents: int) -> int:
    return 1 + math.ceil(
        math.log(max(n_documents / _FIRST_PHASE_DOCUMENTS, 1), _PHASE_GROWTH_FACTOR)
    )


def assign_phase(document_hash: Column, n_phases: int) -> Column:
    """Assign a document to a zero-based training phase. The last phase gets seven eighths of all documents."""
    uniform = (F.pmod(document_hash, F.lit(1 << 52)) + 1) / (1 << 52)
    return F.greatest(
        n_phases - 1 - F.floor(-F.log(float(_PHASE_GROWTH_FACTOR), uniform)), F.lit(0)
    ).cast("int")


def broadcast_model(
    spark: SparkSession, model: AttentionModel
) -> Callable[[], AttentionModel]:
    """Broadcast the model's arrays and return a factory that creates a task-local copy of the model."""
    shape = model.shape
    arrays = spark.sparkContext.broadcast(
        (model.class_of, model.log_share, model.weights, model.squares)
    )
    return lambda: AttentionModel(shape, *arrays.value).copy()


def train_model(
    encoded: DataFrame, id_counts: np.ndarray, n_phases: int, shape: ModelShape
) -> AttentionModel:
    """Train for one epoch on a materialized (phase, ids) table. The last ID in `id_counts` marks end of document."""
    model = AttentionModel.untrained(id_counts, shape)
    for phase in range(n_phases):
        train_fn = partial(
            _train_partition, broadcast_model(encoded.sparkSession, model)
        )
        documents = encoded.filter(F.col("phase") == phase).select("ids")
        deltas = documents.mapInArrow(
            train_fn, "row bigint, squares float, change array<float>"
        )
        # Weight each task's row update by its squared gradients, so nearly empty tasks do not dilute the average.
        means = (
            F.sum(F.col("squares") * F.col("change")[dim]) / F.sum("squares")
            for dim in range(shape.width)
        )
        update = (
            deltas.groupBy("row")
            .agg(F.max("squares").alias("squares"), F.array(*means).alias("change"))
            .toArrow()
        )
        if len(update):
            rows = update["row"].to_numpy()
            model.weights[rows] += to_matrix(update["change"])
            model.squares[rows] += update["squares"].to_numpy()
    return model


def _train_partition(
    current: Callable[[], AttentionModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    initial, model = current(), current()
    for batch in batches:
        for ids, offsets in iter_id_slices(batch["ids"], model.end_id + 1):
            model.learn(ids, offsets)
    rows = np.flatnonzero(model.squares > initial.squares)
    squared_grads = model.squares[rows] - initial.squares[rows]
    deltas = model.weights[rows] - initial.weights[rows]
    yield pa.record_batch(
        {"row": rows, "squares": squared_grads, "change": to_lists(deltas)}
    )
