import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changewatch.llm import queries
from changewatch.llm.packing import (
    PackingConfig,
    choose_cuts,
    pack_documents,
    explode_pieces,
)
from changewatch.llm.tokens import Encoder, tokenizer_file
from tests.builders import rows
from tests.comparison import get_sample_dir
from tests.llm.corpus import make_documents_df, make_edge_case_records, generate_text

SMALL_PACKING_CONFIG = PackingConfig(
    end_id=2, length=64, run_bytes=3000, block_bytes=2000
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


def unpack_documents(sequences_df):
    """Reconstruct the documents in sequence order, checking each sequence's offsets and padding."""
    documents = []
    for sequence in sequences_df.orderBy("sequence_id").collect():
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            if piece.start == 0:
                documents.append((piece.doc_id, []))
            assert (piece.offset, piece.start) == (offset, len(documents[-1][1]))
            documents[-1][1].extend(ids[offset : (offset := offset + piece.length)])
        assert offset == sequence.n_tokens and ids[offset:] == [0] * (
            SMALL_PACKING_CONFIG.length - offset
        )
    return [(doc_id, tuple(ids)) for doc_id, ids in documents]


def test_choose_cuts_minimises_cost():
    rng = random.Random(0)
    for _ in range(200):
        positions = [0, *np.cumsum(rng.choices(range(1, 11), k=9)).tolist()]
        penalties = {position: rng.choice([0, 2, 30]) for position in positions}

        def compute_cost(cuts, penalties=penalties):
            windows = list(pairwise(cuts))
            fits = all(end - start <= 10 for start, end in windows)
            return (
                sum(10 - (end - start) + penalties[end] for start, end in windows)
                if fits
                else 1e9
            )

        candidate_cuts = (
            cuts for count in range(9) for cuts in combinations(positions[1:-1], count)
        )
        chosen_cuts = choose_cuts(positions, list(penalties.values()), 10)
        assert (chosen_cuts[0], chosen_cuts[-1]) == (0, positions[-1])
        assert compute_cost(chosen_cuts) == min(
            compute_cost([0, *cuts, positions[-1]]) for cuts in candidate_cuts
        )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        *"aB.,!'s1 \t\n\x0b\x1c\x85\xa0~é\u0301Σİ字😀\0",
        " ~ ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [generate_text(n).title().replace(" T", ", T") + "." for n in range(50)]
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        tokens = encoder.encode(pa.array(texts))
        assert [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, path, ids_of
):
    records = make_edge_case_records(5000) + [
        (100 + n, generate_text(n, n)) for n in range(80)
    ]
    docs_df = make_documents_df(spark, records)
    sequences_df = pack_documents(docs_df, path, SMALL_PACKING_CONFIG)
    unpacked = unpack_documents(sequences_df)
    assert Counter(unpacked) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in records
    )
    assert [(doc_id,) for doc_id, _ in unpacked] == rows(docs_df, "doc_id")
    repartitioned_rows = rows(
        pack_documents(docs_df.repartition(7), path, SMALL_PACKING_CONFIG),
        "sequence_id",
        "token_ids",
    )
    assert repartitioned_rows == rows(sequences_df, "sequence_id", "token_ids")
    assert len({sequence_id >> 32 for sequence_id, _ in repartitioned_rows}) > 3


@pytest.mark.parametrize(
    ("n_sentences", "expected"),
    [
        ((4, 4), [(0, 0, 41), (1, 1, 41)]),
        ((4, 4, 10), [(0, 0, 41), (0, 1, 20), (1, 1, 21), (1, 2, 40), (2, 2, 61)]),
    ],
)
def test_splits_documents_at_sentence_boundaries_only_to_reduce_sequence_count(
    spark, path, n_sentences, expected
):
    docs_df = make_documents_df(
        spark, enumerate("a b c d e f g h i. " * count for count in n_sentences)
    )
    pieces_df = explode_pieces(
        pack_documents(docs_df, path, PackingConfig(end_id=2, length=64))
    )
    assert rows(pieces_df, "sequence_id", "doc_id", "length") == expected


def test_packs_sample_with_little_padding(spark, ids_of):
    data_dir = get_sample_dir("sf0.001")
    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    token_ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        assert piece.doc_tokens == len(token_ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sequence_lengths.total() // 4096 + 2
    )


def test_empty_input_returns_no_sequences(spark, path):
    assert (
        pack_documents(
            make_documents_df(spark, []), path, SMALL_PACKING_CONFIG
        ).collect()
        == []
    )
