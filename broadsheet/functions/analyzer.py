"""Text analysis as Column expressions: tokenisation, stop word removal and stemming.

Spark has no stemmer. Stemming a vocabulary table and joining it back would shuffle every token of the corpus on a
heavily skewed join key, so the analysis runs in the scan stage instead: each Arrow batch is dictionary-encoded, only
its distinct tokens are stemmed, and term counts are aggregated within the task.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.batches import pieces
from broadsheet.functions.porter import stem_prefix, stem

TOKEN_PATTERN = "[A-Za-z0-9]+"
MAX_STOP_WORDS = 1_000_000

# Byte translation table for TOKEN_PATTERN: lower-cases ASCII letters, keeps digits and maps other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    code if bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()
_STEM_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms. Queries and articles must be analysed with the same settings.

    ``pattern`` is a Java regular expression matching one token. Tokens are lower-cased, filtered against
    ``stop_words`` and then, if ``stemmed`` is set, reduced to their Porter stem.
    """

    stop_words: frozenset[str] = frozenset()
    pattern: str = TOKEN_PATTERN
    stemmed: bool = True

    @classmethod
    def english(cls, **settings) -> "Analyzer":
        """Create an analyzer with Spark's default English stop words. Requires an active SparkSession."""
        from pyspark.ml.feature import StopWordsRemover

        return cls(
            frozenset(StopWordsRemover.loadDefaultStopWords("english")), **settings
        )

    @classmethod
    def from_table(cls, stop_words: DataFrame, **settings) -> "Analyzer":
        """Create an analyzer with stop words from the ``word`` column, limited in size as every task gets a copy."""
        rows = stop_words.select("word").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"an analyzer holds at most {MAX_STOP_WORDS:,} stop words; see remove_stopwords"
            )
        return cls(
            frozenset(row.word for row in rows if row.word is not None), **settings
        )

    @classmethod
    def from_settings(cls, settings: dict) -> "Analyzer":
        return cls(
            frozenset(settings["stop_words"]), settings["pattern"], settings["stemmed"]
        )

    def to_settings(self) -> dict:
        """Return the settings as a JSON-serialisable dict, to be stored alongside the analysed data."""
        return {
            "stop_words": sorted(self.stop_words),
            "pattern": self.pattern,
            "stemmed": self.stemmed,
        }

    def terms(self, text: Column | str) -> Column:
        """Return the terms of a text in order, including duplicates. Null text yields an empty array."""
        return self._apply(_texts_to_term_lists, "array<string>", self._input(text))

    def counts(
        self,
        text: Column | str,
        only: Iterable[str] | None = None,
        positions: bool = False,
    ) -> Column:
        """Return ``struct<dl, counts: array<struct<term, tf[, positions]>>>`` with one entry per distinct term.

        ``only`` filters the entries to the given terms; ``dl`` and positions are still computed over all terms.
        """
        entry_schema = "term: string, tf: bigint" + (
            ", positions: array<int>" if positions else ""
        )
        kernel = partial(
            _term_counts,
            only=None if only is None else sorted(only),
            positions=positions,
        )
        return self._apply(
            kernel,
            f"struct<dl: bigint, counts: array<struct<{entry_schema}>>>",
            self._input(text),
        )

    def term(self, token: Column | str) -> Column:
        """Return the term for a lower-case token, or null for a stop word."""
        return self._apply(_tokens_to_terms, "string", token)

    def piece_terms(self, pieces: Column | str) -> Column:
        """Map pre-split texts (an array of string arrays) to terms, treating each string as a single token."""
        return self._apply(_nested_tokens_to_terms, "array<array<string>>", pieces)

    def _input(self, text: Column | str) -> Column | str:
        """Tokenise in the JVM for a custom pattern. The default pattern is vectorised in the Arrow kernel instead."""
        if self.pattern == TOKEN_PATTERN:
            return text
        return F.transform(
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
            lambda token: F.lower(token),
        )

    def _apply(
        self, kernel: Callable, return_type: str, column: Column | str
    ) -> Column:
        stop_words = sorted(self.stop_words)
        stemmed = self.stemmed

        def analyze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dropped = pa.array(["", *stop_words], pa.string())
            to_term = lru_cache(_STEM_CACHE_SIZE)(stem) if stemmed else str
            for batch in batches:
                # Token arrays use many times more memory than the source text, so process each batch in chunks.
                for chunk in pieces(batch):
                    yield kernel(chunk, dropped, to_term)
                pa.default_memory_pool().release_unused()

        return F.arrow_udf(analyze, return_type)(column)


def _tokens_to_terms(
    tokens: pa.Array, dropped: pa.Array, to_term: Callable
) -> pa.Array:
    encoded = tokens.dictionary_encode()
    keep_mask = pc.invert(pc.is_in(encoded.dictionary, dropped))
    return _stem_where(encoded.dictionary, keep_mask, to_term).take(encoded.indices)


def _nested_tokens_to_terms(
    pieces: pa.Array, dropped: pa.Array, to_term: Callable
) -> pa.Array:
    if not pa.types.is_list(pieces.type):
        return _tokens_to_terms(pc.ascii_lower(pieces), dropped, to_term)
    return pa.ListArray.from_arrays(
        pieces.offsets, _nested_tokens_to_terms(pieces.values, dropped, to_term)
    )


def _texts_to_term_lists(
    texts: pa.Array, dropped: pa.Array, to_term: Callable
) -> pa.Array:
    offsets, term_ids, vocabulary = _encode_terms(texts, dropped, to_term)
    return pa.ListArray.from_arrays(offsets, vocabulary.take(term_ids))


def _term_counts(
    texts: pa.Array,
    dropped: pa.Array,
    to_term: Callable,
    only: list[str] | None,
    positions: bool,
) -> pa.Array:
    offsets, term_ids, vocabulary = _encode_terms(texts, dropped, to_term, only)
    doc_lengths = np.diff(offsets)
    indices = np.flatnonzero(term_ids >= 0)
    row_ids = np.searchsorted(offsets, indices, side="right") - 1
    group_keys = row_ids * len(vocabulary) + term_ids[indices]
    order = np.argsort(group_keys, kind="stable")
    indices = indices[order]
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    group_offsets = np.append(group_starts, len(indices))
    fields = {
        "term": vocabulary.take(term_ids[indices[group_starts]]),
        "tf": pa.array(np.diff(group_offsets)),
    }
    if positions:
        fields["positions"] = pa.ListArray.from_arrays(
            group_offsets, pa.array(indices - offsets[row_ids], pa.int32())
        )
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    counts = pa.ListArray.from_arrays(
        np.searchsorted(row_ids[group_starts], np.arange(len(offsets))), entries
    )
    return pa.StructArray.from_arrays(
        [pa.array(doc_lengths), counts], names=["dl", "counts"]
    )


def _encode_terms(
    texts: pa.Array, dropped: pa.Array, to_term: Callable, only: list[str] | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Encode a batch as row offsets, a term id per occurrence and a vocabulary. Terms not in ``only`` get id -1."""
    token_lists = texts if pa.types.is_list(texts.type) else _split_tokens(texts)
    encoded = token_lists.flatten().dictionary_encode()
    tokens = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    keep_mask = pc.invert(pc.is_in(tokens, dropped))
    if only is None:
        terms = _stem_where(tokens, keep_mask, to_term)
    else:
        terms = _stem_where(
            tokens, pc.and_(keep_mask, _may_stem_to(tokens, only)), to_term
        )
        terms = pc.if_else(pc.is_in(terms, pa.array(only, pa.string())), terms, None)
    terms = terms.dictionary_encode()
    keep_indices = np.flatnonzero(keep_mask.to_numpy(zero_copy_only=False)[token_ids])
    row_ends = np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
    offsets = np.searchsorted(keep_indices, np.append(0, row_ends))
    return (
        offsets,
        terms.indices.fill_null(-1).to_numpy()[token_ids[keep_indices]],
        terms.dictionary,
    )


def _split_tokens(texts: pa.Array) -> pa.Array:
    # A slice shares the buffers of the whole batch, so copy it to process only its own bytes.
    texts = pa.concat_arrays([texts])
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(
        data.to_pybytes().translate(_NORMALIZATION_TABLE) if data else b""
    )
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, normalized], offset=texts.offset
    )
    return pc.ascii_split_whitespace(texts)


def _may_stem_to(tokens: pa.Array, terms: list[str]) -> pa.Array:
    """Return a mask that is false for tokens that cannot stem to any of ``terms``, so most tokens skip stemming."""
    prefixes = {stem_prefix(term)[:4] for term in terms}
    mask = pa.array(np.zeros(len(tokens), bool))
    for length in set(map(len, prefixes)):
        same_length_prefixes = pa.array(
            [prefix for prefix in prefixes if len(prefix) == length]
        )
        mask = pc.or_(
            mask,
            pc.is_in(pc.utf8_slice_codeunits(tokens, 0, length), same_length_prefixes),
        )
    return mask


def _stem_where(tokens: pa.Array, wanted: pa.Array, to_term: Callable) -> pa.Array:
    """Return the term for each token selected by the ``wanted`` mask, and null for the rest."""
    terms = pa.array(
        list(map(to_term, tokens.filter(wanted).to_numpy(zero_copy_only=False))),
        pa.string(),
    )
    return pc.replace_with_mask(pa.nulls(len(tokens), pa.string()), wanted, terms)
