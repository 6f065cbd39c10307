"""Greedy WordPiece token counts in linear time, based on Song et al., "Fast WordPiece Tokenization" (2021)."""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketcast.llm.batches import segment_sums, split_words, text_udf
from basketcast.llm.vocabularies import CONTINUATION_PREFIX

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1


class PieceAutomaton(NamedTuple):
    """A vocabulary trie with failure links that counts pieces without backtracking or building substrings.

    When node n has no edge for the next character, longest-match-first would emit `pops[n]` pieces from
    the start of the text matched so far. The remaining suffix leads to the node `failures[n]`.
    """

    edges: list[dict[str, int]]
    failures: list[int]
    pops: list[int]

    @classmethod
    def build(cls, vocabulary: Iterable[str]) -> "PieceAutomaton":
        edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE_WORD if is_continuation else _WORD_START
            for character in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ):
                node = edges[node].setdefault(character, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)

        failures = [_NOWHERE] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failures[node], pops[node] = _INSIDE_WORD, 1
                    continue
                failure_node = failures[parent]
                n_pops = pops[parent]
                while failure_node != _NOWHERE and character not in edges[failure_node]:
                    failure_node, n_pops = (
                        failures[failure_node],
                        n_pops + pops[failure_node],
                    )
                if failure_node != _NOWHERE:
                    failures[node], pops[node] = edges[failure_node][character], n_pops
        return cls(edges, failures, pops)

    def count(self, word: str) -> int:
        """Return the number of pieces in `word`, or 0 if it cannot be tokenized with the vocabulary."""
        edges, failures, pops = self
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, n_pieces = failures[node], n_pieces + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node > _INSIDE_WORD:
            node, n_pieces = failures[node], n_pieces + pops[node]
        return n_pieces if node == _INSIDE_WORD else 0


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return (doc_id, n_words, n_tokens, n_unknown) for each document, without a shuffle.

    Words are split on ASCII whitespace and tokenized by greedy longest match against `vocabulary`. A word
    that cannot be tokenized is unknown and counts as one token. Only the vocabulary's automaton is broadcast.

    All counts are zero for a null or empty text, and texts and words are never truncated. Each input row
    yields one output row regardless of its id, so empty input yields no rows. Other columns are ignored.
    """
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        tuple(PieceAutomaton.build(vocabulary))
    )

    def compute_counts(slices: Iterator[pa.StringArray]) -> Iterator[pa.StructArray]:
        automaton = PieceAutomaton(*broadcast_tables.value)
        for words, offsets in map(split_words, slices):
            encoded = words.dictionary_encode()
            pieces_per_distinct_word = np.fromiter(
                map(automaton.count, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            n_pieces = pieces_per_distinct_word[encoded.indices.to_numpy()]
            counts = [
                np.diff(offsets),
                *(
                    segment_sums(values, offsets)
                    for values in (np.maximum(n_pieces, 1), n_pieces == 0)
                ),
            ]
            yield pa.StructArray.from_arrays(
                counts, ["n_words", "n_tokens", "n_unknown"]
            )

    counts_udf = text_udf(
        compute_counts, "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"
    )
    return documents.select("doc_id", counts_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
