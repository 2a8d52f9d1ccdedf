import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import tokens
from broadsheet.llm.jobs import TOKENIZER_FILE, default_packing, packing_report
from broadsheet.llm.packing import (
    OpenSequences,
    Piece,
    assemble_sequences,
    pack_sequences_online,
)
from broadsheet.llm.tokens import TokenEncoder, load_tokenizer
from tests.llm.support import documents, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer, {})


def encode_token_ids(tokenizer, text: str | None, *suffix_ids: int) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    )


def group_contiguous_pieces(pieces, key: str, offset_col: str) -> dict[int, list]:
    """Group pieces by ``key`` and assert that each group starts at offset 0 and has no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece.length > 0 and piece[offset_col] == sum(
            previous.length for previous in groups[piece[key]]
        )
        groups[piece[key]].append(piece)
    return groups


def blank(length: int) -> Piece:
    return Piece(0, 0, length, 0, bytes(4 * length))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aZÉßÿİΣ'.,!?1 \n\x1c\x85\xa0\u0301", "'s", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, parts):
    text = "".join(parts)
    assert encoder.by_word and list(encoder.encode(pa.array([text]))) == [
        encode_token_ids(tokenizer, text).tobytes()
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = ["Two  words\n", None]
    assert list(TokenEncoder(tokenizer, {}).encode(pa.array(texts))) == [
        encode_token_ids(tokenizer, text).tobytes() for text in texts
    ]


def test_slicing_and_full_cache_do_not_change_encoding(tokenizer, corpus, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    texts = [doc["text"] for doc in corpus[:50]]
    cache = {}
    assert list(TokenEncoder(tokenizer, cache).encode(pa.array(texts))) == [
        encode_token_ids(tokenizer, t).tobytes() for t in texts
    ]
    assert sum(array.nbytes for array in cache.values()) <= 20_000


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(3)
    open_sequences = OpenSequences(20)
    for length in (rng.randint(1, 20) for _ in range(2000)):
        levels = [
            sum(piece.length for piece in sequence)
            for group in open_sequences.windows.values()
            for sequence in group
        ] + [0]
        candidates = (i for i, fill in enumerate(levels) if fill + length <= 20)
        outcomes = [
            [*levels[:i], levels[i] + length, *levels[i + 1 :]] for i in candidates
        ]
        open_sequences.place(blank(length))
        min_cost = min(
            sum(n * n for fill, n in Counter(outcome).items() if 0 < fill < 20)
            for outcome in outcomes
        )
        assert (open_sequences.counts**2).sum() == min_cost


def test_hard_to_pack_lengths_respect_open_sequence_and_padding_limits():
    consumed = []
    stream = pack_sequences_online(
        (consumed.append(1) or blank(51) for _ in range(1000)),
        100,
        max_padding=0,
        max_open=200,
    )
    first = next(stream)
    assert len(consumed) == 200 and len([first, *stream]) == 510
    unsplit = pack_sequences_online(
        (blank(51) for _ in range(10)), 100, max_padding=100, max_open=200
    )
    assert [[piece.length for piece in sequence] for sequence in unsplit] == [[51]] * 10


def test_report_covers_every_token_once_with_low_padding(
    spark, folder, corpus, tokenizer
):
    pieces = packing_report(spark, folder).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc in corpus:
        ids, doc_pieces = (
            encode_token_ids(tokenizer, doc["text"], 1),
            by_document[doc["doc_id"]],
        )
        assert sum(piece.length for piece in doc_pieces) == len(ids)
        assert all(
            (p.doc_tokens, p.ids_crc32)
            == (len(ids), zlib.crc32(ids[p.start :][: p.length]))
            for p in doc_pieces
        )
    token_counts = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(token_counts) == 2048 and np.mean(token_counts) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a very long text. " * 9000),
    ]
    packed_df = (
        default_packing(with_conflicting_columns(documents(spark, rows)))
        .coalesce(1)
        .checkpoint()
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    ids = {
        key: np.frombuffer(row.ids, "<u4").tolist() for key, row in sequences.items()
    }
    assert all(
        ids[key][row.n_tokens :] == [7] * (2048 - row.n_tokens)
        for key, row in sequences.items()
    )
    restored = [
        (
            doc_pieces[0].doc_id,
            *(
                i
                for piece in doc_pieces
                for i in ids[piece.sequence_id][piece.offset :][: piece.length]
            ),
        )
        for doc_pieces in group_contiguous_pieces(
            packed_df.collect(), "row_id", "start"
        ).values()
    ]
    assert Counter(restored) == Counter(
        (doc_id, *encode_token_ids(tokenizer, text, 1).tolist())
        for doc_id, text in rows
    )
    assert default_packing(documents(spark, [])).count() == 0
