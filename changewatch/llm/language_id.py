"""Language identification using hashed subword features.

A text is represented by the mean embedding of its words' character n-grams, hashed into a
fixed-size table. A linear layer and a softmax turn that into probabilities, as in Joulin et al.,
"Bag of Tricks for Efficient Text Classification" (2016). The embeddings and weights are trained by
SGD on a bounded sample. A fifth of the sample is held out to calibrate the probabilities, which
sharpen with text length. A text is rejected if its top language is below the confidence threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from changewatch.llm.batches import (
    to_list_array,
    to_ragged_bytes,
    map_texts,
    lengths_to_offsets,
    row_indices,
    row_sums,
    to_struct_array,
    text_chunks,
)
from changewatch.llm.words import normalised_words

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang string, confidence double, accepted boolean"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class IdentifierTrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample has about ``rows_per_language`` distinct texts per language, capped at ``max_rows``
    rows and ``max_bytes`` bytes in total. Each SGD step uses one passage.
    """

    bucket_bits: int = 17
    dimensions: int = 16
    rows_per_language: int = 1000
    max_rows: int = 50_000
    max_bytes: int = 32 * 2**20
    passages_per_row: int = 50
    max_steps: int = 12_000
    learning_rate: float = 1.0
    seed: int = 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    Logits are scaled by ``sharpness`` for long texts, and by half that at ``half_length`` subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Convert a batch of logits to calibrated probabilities."""
        scale = (
            self.sharpness * n_subwords / np.maximum(n_subwords + self.half_length, 1)
        )
        return _softmax(logits * scale[:, None])


def train_identifier(
    labelled: DataFrame, config: IdentifierTrainingConfig = IdentifierTrainingConfig()
) -> LanguageIdentifier:
    """Train a language identifier using only the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are skipped, and duplicates are dropped. Sampling is
    based on text hashes, so it does not depend on row order or partitioning. If there are no usable
    rows, the model has no languages.
    """
    sample = collect_training_sample(labelled, config)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    # Initialize embeddings to zero so that unseen subwords do not bias predictions.
    model = LanguageIdentifier(
        tuple(languages.tolist()),
        np.zeros((2**config.bucket_bits, config.dimensions), np.float32),
        rng.normal(0, 0.5, (config.dimensions, len(languages))).astype(np.float32),
    )
    chunks = text_chunks(sample["text"].combine_chunks())
    texts = [
        text.values
        for chunk in chunks
        for text in to_list_array(*normalised_words(chunk))
    ]
    # The sample is sorted by language; hold out every fifth row of each language.
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4

    def sample_passages(
        row_mask: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        for row in (
            rng.choice(np.flatnonzero(row_mask), count) if row_mask.any() else ()
        ):
            yield _sample_passage(texts[row], config.bucket_bits, rng), labels[row]

    n_steps = min(config.max_steps, config.passages_per_row * len(texts))
    for step, (buckets, label) in enumerate(sample_passages(~is_holdout, n_steps)):
        _sgd_step(model, buckets, label, config.learning_rate * (1 - step / n_steps))
    return (
        _calibrate(model, sample_passages(is_holdout, n_steps // 4 + 1))
        if is_holdout.any()
        else model
    )


def identify_language(
    text: Column, model: LanguageIdentifier, min_confidence: float = 0.65
) -> Column:
    """Classify the full text, returning a struct of ``lang``, ``confidence`` and ``accepted``.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with
    confidence 0 and is not accepted. Ties between languages are broken alphabetically.
    """
    predict = partial(
        _predict_languages, model=_compress_model(model), min_confidence=min_confidence
    )
    return map_texts(predict, text, _PREDICTION_SCHEMA)


def drop_unidentified(
    docs: DataFrame, model: LanguageIdentifier, min_confidence: float = 0.65
) -> DataFrame:
    """Keep the rows accepted by :func:`identify_language`, preserving all columns.

    Rows are classified independently, so ids may be null or duplicated, and empty input gives empty
    output. If the model has no languages, only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER))
    return docs.filter(identify_language(col("text"), model, min_confidence).accepted)


def collect_training_sample(
    labelled: DataFrame, config: IdentifierTrainingConfig
) -> pa.Table:
    """Collect a bounded training sample of full texts, sorted by language."""
    valid_rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_rows = valid_rows.select("lang", xxhash64("text").alias("text_hash"), "text")
    lang_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    # Estimate each text's rank in a random ordering of its language, to sample languages evenly.
    expected_rank = pmod("text_hash", lit(2**40)) / 2**40 * col("count")
    sort_cols = ("place", "lang", "text_hash")
    sampled_keys = (
        valid_rows.join(broadcast(lang_counts.limit(config.max_rows)), "lang")
        .select(
            "lang",
            "text_hash",
            expected_rank.alias("place"),
            octet_length("text").alias("size"),
        )
        .filter(
            (col("place") < config.rows_per_language)
            & (col("size") <= config.max_bytes)
        )
        .distinct()
        .orderBy(*sort_cols)
        .limit(config.max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*sort_cols)))
        .filter(col("bytes_so_far") <= config.max_bytes)
    )
    sample = (
        valid_rows.join(broadcast(sampled_keys), ["lang", "text_hash"], "semi")
        .distinct()
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("text_hash", "ascending")])


def _hash_subwords(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams into buckets, returned as a ragged array.

    Spaces mark word boundaries. A lone space is excluded because it occurs in every script and
    would bias predictions towards some language.
    """
    space = pa.scalar(" ", words.type)
    padded_words = pc.binary_join_element_wise(space, space, words)
    offsets = lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    text = (
        to_ragged_bytes(padded_words)[0].tobytes().decode() + " " * MAX_SUBWORD_LENGTH
    )
    characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    n_chars = offsets[-1]
    hashes = np.ones(n_chars, np.uint32)
    buckets = np.empty((n_chars, MAX_SUBWORD_LENGTH), np.int32)
    for i in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + characters[i : i + n_chars]) * _HASH_MULTIPLIER
        buckets[:, i] = hashes >> (32 - bucket_bits)
    remaining_chars = offsets[1:][row_indices(offsets)] - np.arange(n_chars)
    is_subword = np.arange(MAX_SUBWORD_LENGTH) < remaining_chars[:, None]
    is_subword[:, 0] = is_letter = characters[:n_chars] != ord(" ")
    counts = np.minimum(remaining_chars, MAX_SUBWORD_LENGTH) - 1 + is_letter
    return buckets[is_subword], lengths_to_offsets(counts)[offsets]


def _sample_passage(
    words: pa.Array, bucket_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the subword buckets of a random span, from one word up to the full text."""
    length = round(len(words) ** rng.random())
    start = rng.integers(len(words) - length + 1)
    return _hash_subwords(words[start : start + length], bucket_bits)[0]


def _sgd_step(
    model: LanguageIdentifier, buckets: np.ndarray, label: int, learning_rate: float
) -> None:
    """Update the model in place with one SGD step on a passage's cross-entropy loss."""
    rows, counts = np.unique(buckets, return_counts=True)
    frequencies = (counts / len(buckets)).astype(np.float32)
    hidden = frequencies @ model.embeddings[rows]
    error = _softmax(hidden @ model.weights)
    error[label] -= 1
    model.embeddings[rows] -= np.outer(
        frequencies, learning_rate * (model.weights @ error)
    )
    model.weights[:] -= np.outer(hidden, learning_rate * error)


def _calibrate(
    model: LanguageIdentifier, passages: Iterator[tuple[np.ndarray, int]]
) -> LanguageIdentifier:
    """Return the model with the logit scaling that minimizes log loss on held-out passages."""
    passage_stats = [
        (
            model.embeddings[buckets].sum(axis=0) @ model.weights,
            max(len(buckets), 1),
            label,
        )
        for buckets, label in passages
    ]
    logit_sums, n_subwords, labels = map(np.array, zip(*passage_stats))

    def log_loss(candidate: LanguageIdentifier) -> float:
        probabilities = candidate.probabilities(
            logit_sums / n_subwords[:, None], n_subwords
        )
        # The floor keeps a few wrong labels from flattening all probabilities.
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-3).mean()

    grid = product(
        np.geomspace(0.25, 32, 29).tolist(), (0, 5, 10, 20, 40, 80, 160, 320)
    )
    return min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=log_loss,
    )


def _compress_model(model: LanguageIdentifier) -> LanguageIdentifier:
    """Fuse the weights into the embeddings if that gives a smaller, equivalent model."""
    n_dimensions, n_languages = model.weights.shape
    if n_languages >= n_dimensions:
        return model
    return replace(
        model, embeddings=model.embeddings @ model.weights, weights=np.eye(n_languages)
    )


def _predict_languages(
    texts: pa.Array, model: LanguageIdentifier, min_confidence: float
) -> pa.Array:
    lang_indices = np.zeros(len(texts), int)
    confidence = np.zeros(len(texts))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        probabilities = model.probabilities(*_compute_logits(texts, model))
        lang_indices = (probabilities.argmax(axis=1) + 1) * has_letter
        confidence = probabilities.max(axis=1) * has_letter
    return to_struct_array(
        lang=pa.array([UNDETERMINED, *model.languages]).take(lang_indices),
        confidence=confidence,
        accepted=(lang_indices > 0) & (confidence >= min_confidence),
    )


def _compute_logits(
    texts: pa.Array, model: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits and subword count, embedding each distinct word only once."""
    words = normalised_words(texts)
    vocabulary, word_ids = words.distinct()
    buckets, offsets = _hash_subwords(
        vocabulary, len(model.embeddings).bit_length() - 1
    )
    embedding_sums = [
        row_sums(
            row_sums(dimension.take(buckets), offsets).take(word_ids), words.offsets
        )
        for dimension in np.ascontiguousarray(model.embeddings.T)
    ]
    n_subwords = row_sums(np.diff(offsets)[word_ids], words.offsets)
    mean_embeddings = (
        np.column_stack(embedding_sums) / np.maximum(n_subwords, 1)[:, None]
    )
    return mean_embeddings @ model.weights, n_subwords


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
