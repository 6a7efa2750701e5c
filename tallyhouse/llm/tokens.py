"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import to_list_array, sizes_to_offsets
from tallyhouse.llm.caches import WordTokenCache
from tallyhouse.llm.words import Words

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,!?;:"
_PLAIN_WORD = re.compile(f"[{_LETTERS.lower()}]+")

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_letters, _PUNCTUATION)
)


class TextEncoder:
    """Encode text to token ids without adding special tokens.

    A word-level tokenizer (one that lowercases, drops whitespace and splits off punctuation)
    encodes each word independently of its context, so caching is much faster than re-encoding.
    This behavior is detected with probe texts; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        pre_tokenize = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        self._words = WordTokenCache(self._encode_word)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        parts = *_LETTERS, *added_tokens
        probes = pa.array(
            f"The {p} \t\r\na{p}{punct} {p}1" for p in parts for punct in _PUNCTUATION
        )
        self.is_word_level = self._by_words(probes) == self._by_texts(probes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, treating nulls as empty strings."""
        return self._by_words(texts) if self.is_word_level else self._by_texts(texts)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._whole, texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        """Encode word by word using the cache.

        Lowercasing the first letter and splitting off trailing punctuation improves the hit rate.
        """
        words = Words(texts)
        content = words.content.copy()
        last_pos = words.ends - 1
        content[words.starts] = _LOWERCASE_TABLE[content[words.starts]]
        ends_with_punct = (
            (last_pos > words.starts)
            & _IS_STOP[content[last_pos]]
            & _IS_LETTER[content[last_pos - 1]]
        )
        split_indices = np.flatnonzero(ends_with_punct)
        starts = np.insert(words.starts, split_indices + 1, last_pos[split_indices])
        ids, sizes = self._words.of(
            content,
            starts,
            np.insert(words.ends, split_indices, last_pos[split_indices]),
        )
        return to_list_array(
            ids,
            np.diff(
                sizes_to_offsets(sizes)[np.searchsorted(starts, words.text_starts)]
            ),
        )

    def _encode_word(self, word: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(word):
            return self._whole(word)
        byte_level_word = (
            word if word.isascii() else word.translate(self._byte_spelling)
        )
        return [token.id for token in self._merge(byte_level_word)]
