"""Tokenization and sentence boundary detection using the ``tokenizers`` library."""

import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changewatch.llm.batches import (
    to_ragged_bytes,
    lengths_to_offsets,
    release_freed_memory,
    text_chunks,
)
from changewatch.llm.words import split_lines, split_words

# Token ids are stored as unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-task memory budget for the word-to-ids cache; enough for about a million words.
MEMORY_BYTES = 32 * 2**20

_CHUNK_BYTES = 2**20
_SENTENCE_END = "[.!?。！？][\"')\\]]*"
_SEPARATOR = "~"
_WORDS_PER_CALL = 100
_PROBE_TEXT = "One,  two's\tTHREE.\n\n4 5 é ́ ΑΣ Σ\x0b!\x0c?\r\n<b> 字 "


class Tokens(NamedTuple):
    """Token ids for a batch of texts as a ragged array, with sentence end positions."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode`` without special tokens.

    Tokenizers that discard whitespace encode words independently, so each distinct word is encoded
    once and cached, which is several times faster. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._by_word = self._ids(_PROBE_TEXT).tolist() == per_word_ids

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode a text column, treating nulls as empty and line ends as sentence boundaries."""
        encode = self._encode_words if self._by_word else self._encode_whole
        chunks = []
        for chunk in text_chunks(texts, _CHUNK_BYTES):
            chunks.append(encode(chunk))
            release_freed_memory()
        chunk_offsets = lengths_to_offsets([len(chunk.ids) for chunk in chunks])
        return Tokens(
            np.concatenate([chunk.ids for chunk in chunks]),
            lengths_to_offsets(
                np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
            ),
            np.concatenate(
                [
                    chunk.sentence_ends + offset
                    for chunk, offset in zip(chunks, chunk_offsets)
                ]
            ),
        )

    def _encode_words(self, texts: pa.Array) -> Tokens:
        lines, line_offsets = split_lines(texts)
        words = split_words(lines)
        vocabulary, codes = words.distinct()
        data, byte_offsets = to_ragged_bytes(self._recall(vocabulary).take(codes))
        word_starts = byte_offsets // ID_TYPE.itemsize
        is_sentence_end = pc.match_substring_regex(vocabulary, f"{_SENTENCE_END}$")
        sentence_ends = word_starts[1:][
            is_sentence_end.to_numpy(zero_copy_only=False)[codes]
        ]
        line_starts = word_starts[words.offsets]
        return Tokens(
            data.view(ID_TYPE),
            line_starts[line_offsets],
            np.append(sentence_ends, line_starts),
        )

    def _encode_whole(self, texts: pa.Array) -> Tokens:
        ids, lengths, sentence_ends = [], [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            boundaries = [
                match.end() for match in re.finditer(rf"{_SENTENCE_END}(?=\s)|\n", text)
            ]
            token_starts = [start for start, _ in encoding.offsets]
            sentence_ends.extend(len(ids) + np.searchsorted(token_starts, boundaries))
            ids.extend(encoding.ids)
            lengths.append(len(encoding))
        return Tokens(
            np.array(ids, ID_TYPE),
            lengths_to_offsets(lengths),
            np.array(sentence_ends, np.int64),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for an array of distinct words, encoding only cache misses."""
        words = words.cast(pa.string())
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._packed(new_words.to_pylist()), cached_ids.type)
        # Frequent words appear early, so no eviction is needed once the cache is full.
        if len(miss_indices) and self._known.nbytes < MEMORY_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        input_order = np.argsort(np.append(hit_indices, miss_indices))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _packed(self, words: list[str]) -> list[bytes]:
        """Encode words to packed ids in batches, splitting each result on a separator token."""
        separator = self._ids(_SEPARATOR).tobytes()
        packed = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._ids(f" {_SEPARATOR} ".join(batch)).tobytes()
            parts = (
                encoded.split(separator) if len(separator) == ID_TYPE.itemsize else []
            )
            if len(parts) != len(batch) or any(
                len(part) % ID_TYPE.itemsize for part in parts
            ):
                parts = [self._ids(word).tobytes() for word in batch]
            packed += parts
        return packed

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)
