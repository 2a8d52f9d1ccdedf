import pickle
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import substrings, suffix_trees
from broadsheet.llm.jobs import REPEATED_WORDS_SQL, repeated_substring_report
from broadsheet.llm.substrings import remove_repeated_substrings
from broadsheet.llm.suffix_trees import SuffixTree
from broadsheet.llm.word_codes import WordCode, split_codes, split_words, hash_words
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)


def reference_remove_substrings(rows, window: int) -> list[tuple]:
    """Return ``(doc_id, removed ranges, remaining words)`` for each row by brute force. IDs must be distinct."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        doc_words = words(text)
        removed_mask = bytearray(len(doc_words))
        for start in range(len(doc_words) - window + 1):
            if (ngram := " ".join(doc_words[start : start + window])) in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(ngram)
        ranges = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results.append(
            (
                doc_id,
                ranges,
                tuple(
                    word
                    for word, is_removed in zip(doc_words, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def summarize_results(rows) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), tuple(words(row.remaining)))
        for row in rows
    )


def assert_matches_reference(spark, rows, window: int = 20, **options) -> None:
    results = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), window, **options
    ).collect()
    assert summarize_results(results) == Counter(
        reference_remove_substrings(rows, window)
    ) and preserves_conflicting_columns(results)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=6).map(tuple), max_size=12))
def test_internal_nodes_are_right_maximal_repeats(strings):
    lengths = np.array(list(map(len, strings)), np.int64)
    tree = SuffixTree.build(
        np.array(sum(strings, ()), np.int32), np.cumsum(lengths) - lengths, lengths
    )
    paths = {0: ()}
    for string, node in zip(strings, tree.leaf_parents):
        while node:
            assert (
                paths.setdefault(node, string[: tree.depths[node]])
                == string[: tree.depths[node]]
            )
            node = tree.parents[node]
    repeats = {
        tuple(commonprefix([a, b])) for i, a in enumerate(strings) for b in strings[:i]
    }
    assert sorted(paths.values()) == sorted(repeats | {()}) and len(paths) == len(
        tree.parents
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0a!`é😀\0"), max_size=6),
    st.integers(0, 11_000),
)
def test_encoded_and_raw_texts_split_at_same_word_boundaries(texts, n_filler_words):
    word_code = WordCode.of(
        pa.array(
            [*(b"w%d" % n for n in range(n_filler_words)), b"a", "é".encode()],
            pa.binary(),
        )
    )
    raw_words, offsets = split_words(pa.array(texts, pa.string()))
    assert [
        raw_words[a:b].cast(pa.string()).to_pylist() for a, b in pairwise(offsets)
    ] == list(map(words, texts))
    codes = word_code.encode(raw_words, hash_words(raw_words)).to_pylist()
    actual_codes, actual_offsets = split_codes(
        pa.array([b"".join(codes[a:b]) for a, b in pairwise(offsets)], pa.binary())
    )
    assert (
        actual_codes.to_pylist() == codes
        and actual_offsets.tolist() == offsets.tolist()
    )
    assert len(set(codes)) == len(set(raw_words.to_pylist()))


def test_report_and_sql_query_match_reference(spark, folder, corpus):
    expected = [
        (
            doc_id,
            len(remaining) + (n := sum(b - a for a, b in ranges)),
            n,
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, ranges, remaining in reference_remove_substrings(
            [(doc["doc_id"], doc["text"]) for doc in corpus], 20
        )
    ]
    assert (
        sorted(map(tuple, repeated_substring_report(spark, folder).collect()))
        == expected
    )
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(corpus))
        assert sorted(connection.sql(REPEATED_WORDS_SQL).fetchall()) == expected


@pytest.mark.parametrize("window", [1, 2, 5, 20, 70])
def test_matches_reference_with_many_prefix_groups(spark, window):
    rng = random.Random(window)
    passages = [
        words(random_text(rng, 90, "abé😀")),
        rng.choices("abc", k=90),
        ["ha"] * 90,
        ["tick", "tock"] * 45,
    ]

    def make_text() -> str:
        parts = (
            rng.choice(passages)[rng.randint(0, 80) :]
            + rng.choices("abx", k=rng.randint(0, 3))
            for _ in range(3)
        )
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t "])
            for part in parts
            for word in part
        )

    texts = [make_text() for _ in range(120)] + [" ".join(passages[0])] * 60
    assert_matches_reference(
        spark,
        list(zip(rng.sample(range(-300, 300), len(texts)), texts)),
        window,
        group_words=32 * window,
    )


def test_matches_reference_when_subtrees_exceed_group_size(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_FREQUENT_PREFIXES", 0)
    rng = random.Random(3)
    assert_matches_reference(
        spark,
        [(n, " ".join(rng.choices("ab", k=40))) for n in range(90)],
        11,
        group_words=110,
    )


def test_window_document_and_chunk_boundaries(spark):
    rng = random.Random(5)
    a = words(random_text(rng, 30))
    b = words(random_text(rng, 30))
    long_doc = [f"w{rng.randrange(5000)}" for _ in range(600_000)]
    texts = [
        a[:20],
        ["<", *a[:19], ">"],
        ["<", *a[:20], ">"],
        b[:10],
        b[10:25],
        b[:25],
        [word.upper() for word in a],
    ]
    texts += [
        long_doc[524_000:524_500],
        long_doc + long_doc[100:140],
        long_doc[::-1][:50] * 2,
    ]
    assert_matches_reference(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )


def test_preserves_whitespace_of_remaining_words(spark):
    docs_df = documents(spark, [(1, "b c d"), (2, "\n a\tb c  d\n\ne\xa0f \n")])
    assert {
        row.remaining for row in remove_repeated_substrings(docs_df, 3).collect()
    } == {"b c d", "\n a\te\xa0f \n"}


def test_passage_shared_by_all_documents_is_shuffled_once_without_skew(spark):
    rng = random.Random(8)
    passage = random_text(rng, 120)
    docs_df = documents(spark, [(n, passage) for n in range(600)]).selectExpr(
        "doc_id", "0L AS variant", "text"
    )
    word_code = WordCode.fit(docs_df)
    frequent_prefixes, _ = substrings._estimate_frequent_prefixes(
        docs_df, spark.sparkContext.broadcast(vars(word_code)), 20, 100
    )
    (chunk,) = substrings._iter_chunks(
        docs_df.toArrow().combine_chunks().to_batches(), word_code, 20
    )
    shuffle_rows = pa.Table.from_batches(
        chunk.dealt(frequent_prefixes, 100)
    ).to_pylist()
    prefixes = {
        row["words"][: row["prefix_bytes"]]
        for row in shuffle_rows
        if row["end"] is None
    }
    assert len(shuffle_rows) == 599 + 101 and len(prefixes) == 101


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \nab!`é\0", max_size=60), max_size=5), st.integers(1, 6))
def test_suffix_encoding_round_trips(texts, window):
    def canonicalize(suffixes) -> tuple:
        positions = suffix_trees.concat_ranges(
            suffixes.places - suffixes.leads, suffixes.leads + suffixes.lengths
        )
        symbols = suffixes.symbols[positions].tolist()
        columns = (suffixes.leads, suffixes.lengths, suffixes.origins)
        return list(map(symbols.index, symbols)), *(
            column.tolist() for column in columns
        )

    ids = np.arange(len(texts))
    batch = pa.record_batch(
        {"doc_id": ids, "variant": -ids, "text": pa.array(texts, pa.string())}
    )
    for chunk in substrings._iter_chunks(
        [batch], WordCode.of(pa.array([b"a", b"!"])), window
    ):
        if len(chunk.suffixes):
            encoded = chunk._coded(
                chunk.suffixes, np.ones(len(chunk.suffixes), np.int64)
            )
            assert canonicalize(
                substrings._decode_suffixes(encoded, window)
            ) == canonicalize(chunk.suffixes)


def test_broadcast_values_can_be_unpickled_without_the_library(spark, monkeypatch):
    sc, broadcast_values = spark.sparkContext, []
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda value, broadcast=sc.broadcast: broadcast_values.append(value)
        or broadcast(value),
    )
    remove_repeated_substrings(documents(spark, [(1, "a b a b")]))
    assert broadcast_values and b"broadsheet" not in pickle.dumps(broadcast_values)


def test_edge_case_ids_and_texts(spark, as_if_large):
    a, b = (tuple(words(random_text(random.Random(seed), 25))) for seed in (6, 7))
    rows = [
        (None, a),
        (1, a),
        (1, a),
        (1, b),
        (2, a),
        (2, (*b[:22], "!")),
        (4, ()),
        (2**63 - 1, b),
    ]
    docs_df = documents(
        spark, [(3, None), *((doc_id, " ".join(text)) for doc_id, text in rows)]
    )
    unchanged = [
        (None, (), a),
        (1, (), a),
        (1, (), a),
        (1, (), b),
        (3, (), ()),
        (4, (), ()),
    ]
    deduplicated = [
        (2, ((0, 25),), ()),
        (2, ((0, 22),), ("!",)),
        (2**63 - 1, ((0, 25),), ()),
    ]
    assert summarize_results(remove_repeated_substrings(docs_df).collect()) == Counter(
        unchanged + deduplicated
    )


def test_shared_passage_is_kept_once_across_texts_with_same_id(spark):
    results = remove_repeated_substrings(
        documents(spark, [(1, "a b c x"), (1, "y a b c")]), 3
    ).collect()
    assert sorted(len(words(row.remaining)) for row in results) == [1, 4]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " "), (2, "short")]])
def test_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_reference(spark, rows)
