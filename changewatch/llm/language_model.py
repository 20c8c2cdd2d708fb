"""Score texts with a hidden Markov language model trained on the full corpus.

Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token.
Hidden states emit symbols. The end token and each frequent word have a dedicated symbol. Any other
word is emitted as a class, determined by its prefix, and then drawn from that class with add-one
smoothing; each class reserves one count for unseen words. Every word therefore has a probability,
while the per-task tables have a fixed size and the full vocabulary stays distributed.

Training uses Baum-Welch: in each iteration, tasks compute expected counts for their texts, Spark
aggregates them, and the model is re-estimated from the totals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    xxhash64,
)

from changewatch.llm import hmm
from changewatch.llm.batches import (
    to_list_array,
    to_ragged_bytes,
    chunk_slices,
    map_texts,
    lengths_to_offsets,
    row_sums,
    to_struct_array,
    subdivide_offsets,
    text_chunks,
    use_small_batches,
)
from changewatch.llm.words import hash_texts, lowered_words
from changewatch.sources.scratch import materialize, temporarily

END_SYMBOL = 0
N_CLASSES = 1024
CLASS_PREFIX_LENGTH = 3

_SYMBOL_TYPE = np.dtype("<u2")
_PARTIAL_SCORES_SCHEMA = """
    n_tokens long, n_known long, log_counts double, score double, other_words array<string>
"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Up to ``symbol_words`` words get a dedicated symbol. Counts for up to ``lexicon_words`` words
    are sent to every task and the rest are looked up with a join; this does not affect results.
    Training reads every token, but restarts the Markov chain every ``stretch`` tokens to keep the
    vectorized arrays wide.
    """

    n_states: int = 8
    passes: int = 5
    symbol_words: int = 2**14
    lexicon_words: int = 2**18
    stretch: int = 512
    smoothing: float = 5000.0
    seed: int = 1

    def __post_init__(self):
        if self.symbol_words > min(
            self.lexicon_words, np.iinfo(_SYMBOL_TYPE).max - N_CLASSES
        ):
            raise ValueError("too many symbol_words")


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. The first ``n_own`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Words outside the lexicon have a count of 0."""
        vocab_indices = pc.index_in(self.words, vocabulary.cast(self.words.type))
        ranks = np.flatnonzero(vocab_indices.is_valid().to_numpy(zero_copy_only=False))
        vocab_indices = vocab_indices.drop_null().to_numpy()
        counts = np.zeros(len(vocabulary), np.int64)
        counts[vocab_indices] = self.counts[ranks]
        symbols = 1 + _assign_word_classes(vocabulary)
        has_symbol = ranks < self.n_own
        symbols[vocab_indices[has_symbol]] = 1 + N_CLASSES + ranks[has_symbol]
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``masses`` holds each symbol's total add-one-smoothed token count."""

    word_counts: DataFrame
    lexicon: Lexicon
    masses: np.ndarray
    tables: hmm.Tables
    n_texts: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on the full ``text`` of every row.

    Null texts are treated as empty, and rows are not deduplicated. An empty input produces a
    uniform distribution over symbols.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select("text")
    batch_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    lexicon = _build_lexicon(word_counts, config)
    n_texts = texts.count()
    class_tokens, class_words = _class_totals(word_counts)
    masses = _compute_symbol_masses(lexicon, n_texts, class_tokens + class_words)
    symbol_probs = masses / masses.sum()

    tables = hmm.initialize_model(symbol_probs, config.n_states, config.seed)
    symbols = map_texts(
        partial(_encode_symbols, lexicon=lexicon), col("text"), "binary"
    )
    with temporarily(texts.select(symbols.alias("symbols")), "symbols") as sequences:
        for _ in range(config.passes):
            counts = _aggregate_expected_counts(sequences, tables, config.stretch)
            tables = hmm.reestimate(counts, symbol_probs, config.smoothing)
    n_tokens = class_tokens.sum() + n_texts
    n_distinct = class_words.sum() + (n_texts > 0)
    return LanguageModel(
        word_counts, lexicon, masses, tables, n_texts, int(n_tokens), int(n_distinct)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the text's log-likelihood scores for each row of ``docs``.

    ``score`` is the exact log10 probability of the full text, regardless of length.
    ``unigram_score`` is an add-one-smoothed unigram baseline. ``n_known`` is how many of the
    ``n_tokens`` tokens were seen in training. A null or empty text consists of the end token only.
    IDs are not used, so they may be null or duplicated. Other columns are dropped, and an empty
    input returns no rows.
    """
    score_fn = partial(
        _compute_partial_scores,
        lexicon=model.lexicon,
        masses=model.masses,
        tables=model.tables,
        n_texts=model.n_texts,
    )
    scored = docs.select(
        struct(*keep).alias("kept"),
        map_texts(score_fn, col("text"), _PARTIAL_SCORES_SCHEMA).alias("own"),
    )
    scored = materialize(
        scored.select(monotonically_increasing_id().alias("row_id"), "kept", "own.*"),
        "scores",
    )
    corrections = (
        scored.select("row_id", explode("other_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row_id")
        .agg(count("*").alias("n_others"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    log_normalizer = col("n_tokens") * log10(lit(model.n_tokens + model.n_distinct + 1))
    joined = scored.join(corrections, "row_id", "left").fillna(0, ["n_others", "gain"])
    return joined.select(
        "kept.*",
        "n_tokens",
        (col("n_known") + col("n_others")).alias("n_known"),
        (col("log_counts") + col("gain") - log_normalizer).alias("unigram_score"),
        (col("score") + col("gain")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = [lowered_words(texts).values for texts in text_chunks(batch["text"])]
        words, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        yield pa.record_batch([words, counts], ["word", "count"])


def _build_lexicon(word_counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Select the most frequent words by count threshold. Ties are kept or dropped together."""
    # Words seen once stay in their classes, where they serve as a proxy for unseen words.
    by_count = (
        word_counts.filter(col("count") > 1).groupBy("count").agg(count("*").alias("n"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = by_count.toArrow().sort_by([("count", "descending")])
    vocab_sizes = lengths_to_offsets(histogram["n"].to_numpy())
    n_bins = np.count_nonzero(vocab_sizes[1:] <= config.lexicon_words)
    min_count = (
        histogram["count"][n_bins - 1].as_py() if n_bins else np.iinfo(np.int64).max
    )
    top_words = word_counts.filter(col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    n_symbols = int(vocab_sizes[vocab_sizes <= config.symbol_words].max())
    return Lexicon(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), n_symbols
    )


def _class_totals(word_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and distinct word count for each prefix class."""
    word_class = pmod(
        xxhash64(substring("word", 1, CLASS_PREFIX_LENGTH)), lit(N_CLASSES)
    )
    totals = np.zeros((2, N_CLASSES), np.int64)
    by_class = word_counts.groupBy(word_class).agg(F.sum("count"), count("*"))
    for class_id, *sums in by_class.collect():
        totals[:, class_id] = sums
    return totals[0], totals[1]


def _compute_symbol_masses(
    lexicon: Lexicon, n_texts: int, prefix_masses: np.ndarray
) -> np.ndarray:
    word_masses = lexicon.counts[: lexicon.n_own] + 1
    class_masses = prefix_masses + 1
    np.subtract.at(
        class_masses, _assign_word_classes(lexicon.words[: lexicon.n_own]), word_masses
    )
    return np.concatenate([[n_texts + 1], class_masses, word_masses])


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(
        words, 0, CLASS_PREFIX_LENGTH
    ).dictionary_encode()
    classes = hash_texts(prefixes.dictionary) % np.uint64(N_CLASSES)
    return classes.astype(_SYMBOL_TYPE)[prefixes.indices.to_numpy()]


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def _encode_symbols(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    words = lowered_words(texts)
    vocabulary, codes = words.distinct()
    symbols, offsets = _append_end_symbols(
        lexicon.look_up(vocabulary)[0][codes], words.offsets
    )
    return pa.array(
        [seq.tobytes() for seq in np.split(symbols, offsets[1:-1])], pa.binary()
    )


def _aggregate_expected_counts(
    sequences: DataFrame, tables: hmm.Tables, max_length: int
) -> hmm.Tables:
    """Sum expected counts over all sequences, first per partition and then by model table row."""
    totals = np.zeros_like(tables.stacked())
    state_cols = [f"state_{i}" for i in range(totals.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(tables.stacked())
        for batch in batches:
            for row_slice in chunk_slices(batch["symbols"], 2**20):
                data, offsets = to_ragged_bytes(batch["symbols"][row_slice])
                offsets = subdivide_offsets(
                    offsets // _SYMBOL_TYPE.itemsize, max_length
                )
                sums += hmm.expected_counts(
                    tables, data.view(_SYMBOL_TYPE), offsets
                ).stacked()
        nonzero = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero, *sums[nonzero].T.astype(np.float32)], ["entry", *state_cols]
        )

    schema = ", ".join(["entry long", *(f"{name} float" for name in state_cols)])
    summed = (
        sequences.mapInArrow(aggregate_partition, schema)
        .groupBy("entry")
        .sum(*state_cols)
        .toArrow()
    )
    entries, *columns = (column.to_numpy() for column in summed.columns)
    totals[entries] = np.column_stack(columns)
    return hmm.Tables.from_stacked(totals)


def _compute_partial_scores(
    texts: pa.Array,
    lexicon: Lexicon,
    masses: np.ndarray,
    tables: hmm.Tables,
    n_texts: int,
) -> pa.Array:
    """Score texts, treating words outside the lexicon (``other_words``) as unseen."""
    words = lowered_words(texts)
    vocabulary, codes = words.distinct()
    symbols, counts = lexicon.look_up(vocabulary)
    log_counts = np.log10(counts + 1)
    # P(word | symbol) is 1 for a word with a dedicated symbol.
    word_log_probs = log_counts - np.log10(masses)[symbols]
    log_likelihoods = hmm.log10_likelihoods(
        tables, *_append_end_symbols(symbols[codes], words.offsets)
    )
    is_oov = (counts == 0)[codes]
    oov_offsets = lengths_to_offsets(is_oov)[words.offsets]
    return to_struct_array(
        n_tokens=np.diff(words.offsets) + 1,
        n_known=np.diff(words.offsets - oov_offsets) + (n_texts > 0),
        log_counts=row_sums(log_counts[codes], words.offsets) + np.log10(n_texts + 1),
        score=log_likelihoods + row_sums(word_log_probs[codes], words.offsets),
        other_words=to_list_array(words.values.filter(is_oov), oov_offsets),
    )
