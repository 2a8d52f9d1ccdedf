"""Encode text as token ids using a tokenizer from the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from broadsheet.llm.frames import iter_strings, iter_utf8_bytes

ID_BYTES = 4
MEMO_BYTES = 12 << 20

_SLICE_BYTES = 8 << 20
# Latin letters that are already normalized and case-fold the same way everywhere, and trailing punctuation marks.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_MARKS = ".,;:!?"
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 Words.\r\nÉté\x0bgrößer?!\x0cWORDS. "


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass
class TokenEncoder:
    """Encodes texts as little-endian 32-bit token ids, matching the tokenizer's output without special tokens.

    A probe text detects tokenizers that drop whitespace, ignore case and split punctuation from words. For those, a
    text is encoded by concatenating the ids of its words, which is several times faster. ``memo`` starts as an empty
    dictionary and caches up to about ``MEMO_BYTES`` of words and their ids.
    """

    tokenizer: Tokenizer
    memo: dict[str, pa.Array]

    def __post_init__(self) -> None:
        self.memo.setdefault("words", pa.array([], pa.string()))
        self.memo.setdefault("ids", pa.array([], pa.large_binary()))
        letters = re.findall(_LETTERS, "".join(map(chr, range(256))))
        self.spelling = {ord(letter): self._spell(letter) for letter in letters}
        self.by_word = self._from_words(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, treating null as an empty string."""
        if not self.by_word:
            yield from map(self._whole, iter_strings(texts))
            return
        texts = texts.fill_null("")
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(pc.binary_length(texts)) // _SLICE_BYTES))
            + 1
        )
        for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
            yield from iter_utf8_bytes(
                self._from_words(texts[start:end].cast(pa.string()))
            )

    def _from_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary
        separator = pa.scalar(b"", pa.large_binary())
        is_latin_word = pc.match_substring_regex(
            distinct_words, f"^{_LETTERS}+[{_MARKS}]*$"
        )
        base_words = pc.if_else(
            is_latin_word,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _MARKS)),
            distinct_words,
        )
        punctuation = pc.if_else(
            is_latin_word,
            pc.utf8_ltrim(distinct_words, "".join(map(chr, self.spelling))),
            "",
        )
        part_ids = self._recall(pa.concat_arrays([base_words, punctuation]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(base_words)], part_ids[len(base_words) :], separator
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)),
            separator,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing only cache misses.

        Words made up entirely of Latin letters are passed directly to the tokenizer's model.
        """
        n_cached = len(self.memo["words"])
        model = self.tokenizer.model
        dict_encoded = pa.concat_arrays([self.memo["words"], words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        new_ids = (
            (
                _pack_ids([t.id for t in model.tokenize(word.translate(self.spelling))])
                if is_latin_word
                else self._whole(word)
            )
            for word, is_latin_word in zip(
                new_words.to_numpy(False),
                pc.match_substring_regex(new_words, f"^{_LETTERS}+$").to_numpy(False),
            )
        )
        ids = pa.concat_arrays(
            [
                self.memo["ids"],
                pa.array(new_ids, pa.large_binary(), size=len(new_words)),
            ]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= MEMO_BYTES:
            self.memo.update(words=dict_encoded.dictionary, ids=ids)
        return ids.take(dict_encoded.indices[n_cached:])

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _spell(self, letter: str) -> str:
        """Return the letter's representation in the model's vocabulary."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
