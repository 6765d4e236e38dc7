"""Tokenization with the ``tokenizers`` library, with a cache for frequent words."""

import hashlib
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tillscope.llm.arrays import to_binary_array, lengths_to_offsets, get_byte_buffer

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 32 << 20

_MAX_CHUNKS = 500
_WORDS_AT_ONCE = 256
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"
_ENDS_A_WORD = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
# Word-level encoding is used only if it gives identical ids for this text and the added tokens.
_PROBE = f"It's 3.14, isn't it?  Año, é.\n\nA.\nb,c ...x*y \t  ź. 中文 ΟΔΟΣ. {_LETTERS} \r\n end "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition, serialized with the job so that executors do not need its file.

    Special tokens in the input are encoded as their ids, unless ``special_tokens_as_text`` is set.
    No special tokens are added.
    """

    name: str
    definition: str = field(repr=False)
    special_tokens_as_text: bool = False

    @classmethod
    def from_file(
        cls, file: str, folder: str | None = None, special_tokens_as_text: bool = False
    ) -> "Tokenizer":
        """Load ``file``, resolving relative paths against ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        return cls(path.stem, path.read_text(encoding="utf-8"), special_tokens_as_text)

    @property
    def version(self) -> str:
        """The tokenizer name and a hash of all settings that affect the token ids."""
        digest = hashlib.sha256(
            f"{self.special_tokens_as_text}{self.definition}".encode()
        )
        return f"{self.name}@{digest.hexdigest()[:8]}"

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = _get_encoder(self).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _TextEncoder:
    """Encodes each text whole with the backend tokenizer."""

    def __init__(self, backend: tokenizers.Tokenizer):
        self._library = backend

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            [*map(len, ids)]
        )


class _CachingWordEncoder(_TextEncoder):
    """Splits texts at boundaries that no token spans and caches the token ids of each word."""

    def __init__(self, backend: tokenizers.Tokenizer):
        super().__init__(backend)
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()
        # A per-letter mapping lets plain words skip costly normalization and pre-tokenization.
        char_map = {letter: self._prepared(letter) for letter in _LETTERS}
        space_marker = self._prepared(" a").removesuffix(char_map["a"])
        self._spelling = str.maketrans({**char_map, " ": space_marker, "\n": "\n"})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_byte_buffer(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, word_offsets = get_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        byte_offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return ids.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words, encoding only cache misses."""
        while self._known.nbytes > MAX_REMEMBERED_BYTES:
            self._known = self._known[
                : len(self._known) // 2
            ]  # Frequent words are cached early.
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        hit_indices = pc.index_in(self._known["word"], value_set=words)
        positions = [hit_indices.drop_null().to_numpy()]
        id_chunks = self._known["ids"].filter(hit_indices.is_valid()).chunks

        is_miss = np.ones(len(words), bool)
        is_miss[positions[0]] = False
        misses = np.flatnonzero(is_miss)
        is_plain = np.array(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], super().encode),
        ):
            new_words = words.take(indices)
            positions.append(indices)
            id_chunks.append(to_binary_array(*encode(new_words)))
            new_entries = pa.table(
                [new_words, id_chunks[-1]], schema=self._known.schema
            )
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(id_chunks).take(np.argsort(np.concatenate(positions)))

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._library.model.tokenize
        ids = []
        lengths = []
        for start in range(0, len(words), _WORDS_AT_ONCE):
            text = "\n".join(
                words[start : start + _WORDS_AT_ONCE].to_numpy(zero_copy_only=False)
            )
            tokens = list(map(tokenize, text.translate(self._spelling).split("\n")))
            lengths += map(len, tokens)
            ids.append(
                np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID_TYPE)
            )
        return np.concatenate([np.zeros(0, ID_TYPE), *ids]), lengths_to_offsets(lengths)

    def _prepared(self, word: str) -> str:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        word = word if normalizer is None else normalizer.normalize_str(word)
        if pre_tokenizer is None:
            return word
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(word))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark splits before whitespace, between a letter and punctuation, and after a lone newline."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # UTF-8 lead byte C3 covers the Latin-1 letters, U+00D7 and U+00F7; C3-DF never start whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends_visible_char = is_visible_ascii.copy()
    ends_visible_char[1:] |= is_two_byte_lead[:-1]
    precedes_newline = ends_visible_char[:-1] & (data[1:] == ord("\n"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = precedes_newline | ends_visible_char[:-1] & (
        data[1:] == ord(" ")
    )
    is_boundary[1:-1] |= is_letter[:-1] & _ENDS_A_WORD[data[1:]]
    is_boundary[2:-1] |= (
        precedes_newline[:-1] & (is_visible_ascii | is_two_byte_lead)[2:]
    )
    return is_boundary


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> _TextEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    backend = tokenizers.Tokenizer.from_str(tokenizer.definition)
    backend.encode_special_tokens = tokenizer.special_tokens_as_text
    backend.no_truncation()
    backend.no_padding()
    added_tokens = (
        token.content for token in backend.get_added_tokens_decoder().values()
    )
    probe = pa.array([" ".join([_PROBE, *added_tokens, _PROBE])])
    text_encoder = _TextEncoder(backend)
    word_encoder = _CachingWordEncoder(backend)
    ids_match = np.array_equal(
        word_encoder.encode(probe)[0], text_encoder.encode(probe)[0]
    )
    return word_encoder if ids_match else text_encoder
