"""Lossless word-level byte encoding that compresses text to less than half its size before a shuffle.

Vocabulary words are encoded in one to three bytes by frequency rank, and only the last byte is a stopper (the dense
code of Brisaboa et al. 2003). Out-of-vocabulary words are stored as literals between two spaces. Equal words therefore
have equal codes, and encoded text can be split into words and compared without decoding.
"""

from dataclasses import dataclass
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_VOCABULARY_SIZE = 1 << 18
# The literal encoding of the empty word. It never occurs in a text, so it can separate two encoded texts.
NO_WORD_CODE = b"  "

_MAX_VOCABULARY_WORD_BYTES = 32
_CODE_MARKER = b" "
_CONTINUERS = range(0x21, 0x60)
_STOPPERS = range(0x60, 0x100)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]"), "")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split an Arrow batch like ``split_on_whitespace``, returning the flattened words and Arrow-style list offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().cast(pa.binary())
    offsets = np.asarray(word_lists.offsets)
    is_nonempty = np.asarray(pc.binary_length(words)) > 0
    return words.filter(is_nonempty), offsets - np.searchsorted(
        np.flatnonzero(~is_nonempty), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


@dataclass(frozen=True)
class WordCode:
    """A codebook mapping ``words`` to ``codes``, sorted by ``hashes``.

    It holds at most ``MAX_VOCABULARY_SIZE`` short words, so it is always small enough to broadcast.
    """

    hashes: np.ndarray
    words: pa.Array
    codes: pa.Array

    @classmethod
    def fit(cls, docs: DataFrame, sample_texts: int = 10_000) -> "WordCode":
        """Build the vocabulary from words that occur more than once in a sample of about ``sample_texts`` texts.

        The sample affects only the compression ratio.
        """
        sample_modulus = docs.count() // sample_texts + 1
        sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
        words = sample.select(
            F.explode_outer(split_on_whitespace("text")).alias("word")
        ).selectExpr("binary(word) AS word")
        counts = (
            words.where(F.length("word") <= _MAX_VOCABULARY_WORD_BYTES)
            .groupBy("word")
            .count()
            .where("count > 1")
        )
        vocabulary = (
            counts.orderBy(F.desc("count"), "word")
            .limit(MAX_VOCABULARY_SIZE)
            .toArrow()["word"]
        )
        return cls.of(vocabulary.cast(pa.binary()).combine_chunks())

    @classmethod
    def of(cls, words_by_frequency: pa.Array) -> "WordCode":
        codes_by_length = chain.from_iterable(
            product(*[_CONTINUERS] * n, _STOPPERS) for n in range(3)
        )
        codes = pa.array(
            map(bytes, islice(codes_by_length, len(words_by_frequency))), pa.binary()
        )
        hashes, order = np.unique(hash_words(words_by_frequency), return_index=True)
        return cls(hashes, words_by_frequency.take(order), codes.take(order))

    def encode(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Encode each word, looking it up by its ``hash_words`` hash and comparing bytes to rule out collisions."""
        positions = np.empty(len(words), np.int64)
        order = np.argsort(hashes)
        positions[order] = np.searchsorted(self.hashes, hashes[order])
        indices = pa.array(positions, mask=positions == len(self.hashes))
        in_vocabulary = pc.equal(self.words.take(indices), words).fill_null(False)
        return pc.if_else(
            in_vocabulary,
            self.codes.take(indices),
            pc.binary_join_element_wise(_CODE_MARKER, words, _CODE_MARKER, b""),
        )


def split_codes(encoded_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split encoded texts into word codes, returning the same layout as ``split_words``."""
    data, offsets = flatten_binary_array(encoded_texts)
    is_marker = data == ord(_CODE_MARKER)
    in_literal = np.logical_xor.accumulate(is_marker)
    ends = np.flatnonzero((is_marker | (data >= _STOPPERS.start)) & ~in_literal) + 1
    return build_binary_array(data, np.append(0, ends)), np.searchsorted(
        ends, offsets, side="right"
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_binary_array``."""
    buffers = None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
