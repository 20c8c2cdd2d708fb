"""Vectorised splitting, normalisation and hashing for batches of texts."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from changewatch.llm.batches import (
    to_list_array,
    to_ragged_bytes,
    lengths_to_offsets,
    row_sums,
    subdivide_offsets,
)

# Matches the seed of Spark's xxhash64, so these hashes can be reproduced in SQL.
HASH_SEED = 42

_ASCII_FOLDING = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_CHARACTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\pM*)"
)


class Words(NamedTuple):
    """The words in a batch of texts, stored as a ragged array."""

    values: pa.Array
    offsets: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(to_list_array(*self), pa.scalar(" ", self.values.type))

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        vocabulary, codes = self.distinct()
        return hash_texts(vocabulary)[codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return Words(values if is_word.all() else values.filter(is_word), offsets)


def lowered_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then split with :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of lines. An empty text yields one empty line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    return split_words(_fold_texts(texts))


def segmented_words(texts: pa.Array) -> Words:
    """Split like :func:`normalised_words`, but per character for scripts written without spaces."""
    folded = _fold_texts(texts)
    # These scripts need at least three UTF-8 bytes per character, so skip the regex otherwise.
    if to_ragged_bytes(folded)[0].max(initial=0) >= 0xE0:
        folded = pc.replace_substring_regex(folded, _UNSPACED_CHARACTER, r" \1 ")
    return split_words(folded)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Return each text's :func:`normalised_words` joined by single spaces."""
    data, offsets = to_ragged_bytes(pc.ascii_trim(_fold_texts(texts), " "))
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    collapsed = _to_string_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return collapsed.cast(pa.string())


def _fold_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except letters, marks and digits with spaces."""
    data, offsets = to_ragged_bytes(texts)
    folded = _to_string_array(data.tobytes().translate(_ASCII_FOLDING), offsets)
    return pc.utf8_lower(pc.replace_substring_regex(folded, _OTHER_SEPARATORS, " "))


def _to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64, len(texts))


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    mixed = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes in each row of a ragged array."""
    # Each addition counts eight bit positions in one-byte lanes. Chunks of 255 avoid overflow.
    chunk_offsets = subdivide_offsets(offsets, 255)
    row_chunk_offsets = np.searchsorted(chunk_offsets, offsets)
    threshold = np.diff(offsets)[:, None] // 2
    result = np.zeros((len(threshold), 8), np.uint8)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = row_sums(lanes, chunk_offsets, np.uint64).view(np.uint8).reshape(-1, 8)
        result |= (row_sums(counts, row_chunk_offsets, np.int64) > threshold).astype(
            np.uint8
        ) << bit
    return result.view(np.uint64).ravel()
