"""Subword encoding using byte-level BPE files from the `tokenizers` library.

Two optimizations make it cheap enough for a whole corpus: each distinct word in a slice is encoded once, and
the file's merges are applied by `tiktoken`, which produces the same ids without tracking character offsets.
"""

import json
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding

from basketcast.llm.batches import get_bytes_and_offsets
from basketcast.llm.documents import WHITESPACE

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to themselves in the tokenizer file. The rest map to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

Vocabulary = tuple[dict[bytes, int], dict[str, int]]


def read_byte_bpe(path: str) -> Vocabulary:
    """Read the ordinary and special token ids from a byte-level BPE file. Raises ValueError for other tokenizers."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or config["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(f"the ids in {path} are not in the order of its merges")
    remapped_bytes = enumerate(
        (byte for byte in range(256) if byte not in _VISIBLE_BYTES), start=0x100
    )
    byte_decoder = dict(remapped_bytes)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ordinary_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ordinary_tokens.items()
    }, special_tokens


def get_vocabulary_size(vocabulary: Vocabulary) -> int:
    ordinary_tokens, special_tokens = vocabulary
    return 1 + max([*ordinary_tokens.values(), *special_tokens.values()])


class SubwordEncoder:
    """Encodes strings as binary values of token ids packed as `id_dtype`. Each task creates its own instance."""

    def __init__(self, vocabulary: Vocabulary, id_dtype: str = "<u4"):
        ordinary_tokens, special_tokens = vocabulary
        self._id_type = np.dtype(id_dtype)
        # Separate words with a special token that appears in no text, so that one call can encode them all.
        self._border = f"\0{uuid.uuid4().hex}"
        self._border_id = get_vocabulary_size(vocabulary)
        self._encoding = Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ordinary_tokens,
            special_tokens={**special_tokens, self._border: self._border_id},
        )
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in special_tokens),
            ]
        ] = False

    def encode_texts(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each full text.

        Texts are split at the last whitespace character before each word, where the tokenizer always starts a new token.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split_candidate = data <= ord(" ")
        is_split_candidate[text_offsets[text_offsets > 0] - 1] = False
        splits = np.flatnonzero(is_split_candidate)
        splits = splits[
            np.isin(data[splits], list(WHITESPACE.encode()))
            & self._begins_word[data[splits + 1]]
        ]
        insert_indices = np.searchsorted(splits, text_offsets)
        splits = np.insert(splits, insert_indices, text_offsets).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        return concat_segments(
            self.encode_words(words.dictionary).take(words.indices),
            insert_indices + np.arange(len(text_offsets)),
        )

    def encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each string, encoded independently."""
        joined_bytes, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise("", words, self._border)
        )
        ids = self._encoding.encode_to_numpy(
            str(joined_bytes, "utf-8") + self._border, allowed_special="all"
        )
        separator_indices = np.flatnonzero(ids == self._border_id)
        byte_offsets = (
            separator_indices - np.arange(len(separator_indices))
        ) * self._id_type.itemsize
        return _to_binary_array(
            np.delete(ids, separator_indices).astype(self._id_type), byte_offsets
        )


def concat_segments(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between each pair of consecutive offsets, without copying the data."""
    data, byte_offsets = get_bytes_and_offsets(values)
    return _to_binary_array(data, byte_offsets[offsets])


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
