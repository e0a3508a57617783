"""Encode text to token ids with a ``tokenizers`` file, caching the result for each word."""

import os
import string
from array import array
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotterflow.llm.blocks import to_binary_array, lengths_to_offsets

_WORD_CACHE_SIZE = 1_000_000
_TEXTS_PER_BATCH = 128

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "\u0120"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_VISIBLE_ASCII = _build_byte_mask(bytes(range(0x21, 0x7F)))
# ASCII letters, digits, and the UTF-8 lead bytes that cannot start a whitespace character.
_IS_WORD_START = _IS_LETTER | _build_byte_mask(
    string.digits.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    With ``by_word``, texts are split where the standard byte-level BPE patterns always end a token,
    and each worker caches the token ids of the resulting words. Disable it for tokenizers that add
    a prefix space or whose tokens span whitespace.
    """

    definition: str = field(repr=False)
    end_id: int
    id_type: np.dtype
    by_word: bool = True

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = True) -> "TextEncoder":
        """Load a tokenizer on the driver so that executors do not need a copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition, end_id, np.dtype("<u2" if max_id < 2**16 else "<u4"), by_word
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets delimiting each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self.by_word:
            is_split[_find_safe_split_points(data)] = True
        splits = np.flatnonzero(is_split)
        words = to_binary_array(data, splits).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encode_fn = self._recall if self.by_word else self._encode_each
        encoded = pa.array(encode_fn(unique_words), pa.large_binary())
        _, byte_offsets, ids = encoded.take(words.indices).buffers()
        word_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(splits)) // self.id_type.itemsize
        )
        offsets = word_offsets[np.searchsorted(splits, text_offsets)]
        ids = np.insert(
            np.frombuffer(ids, self.id_type, offsets[-1]), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _recall(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        alpha_words, other_words = [], []
        for word in (
            word for word, ids in zip(words, cached, strict=True) if ids is None
        ):
            is_alpha = (
                word.startswith(b" ") and word[1:].decode(errors="replace").isalpha()
            )
            (alpha_words if is_alpha else other_words).append(word)
        encoded = dict(zip(other_words, self._encode_each(other_words), strict=True))
        encoded.update(zip(alpha_words, self._encode_plain(alpha_words), strict=True))
        # Frequent words appear early, so the cache needs no eviction once it is full.
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(encoded)
        return [
            encoded[word] if ids is None else ids
            for word, ids in zip(words, cached, strict=True)
        ]

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Encode space-prefixed alphabetic words as concatenated text, which is twice as fast."""
        encoded = self._encode_each(
            [b"".join(batch) for batch in batched(words, _TEXTS_PER_BATCH)]
        )
        ids = np.frombuffer(b"".join(encoded), self.id_type)
        starts_word, ends_word = self._word_edges
        is_boundary = np.ones(len(ids) + 1, bool)
        is_boundary[1:-1] = ends_word[ids[:-1]] | starts_word[ids[1:]]
        if is_boundary.sum() != len(words) + 1:
            return self._encode_each(words)
        return (
            to_binary_array(ids, np.flatnonzero(is_boundary))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = chain.from_iterable(map(encode, batched(decoded, _TEXTS_PER_BATCH)))
        return [
            array(self.id_type.char, encoding.ids).tobytes() for encoding in encodings
        ]

    @cached_property
    def _word_edges(self) -> np.ndarray:
        """Start-of-word and end-of-word masks, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        masks = np.zeros((max(vocabulary.values()) + 1, 2), bool)
        masks[list(vocabulary.values())] = [
            (token.startswith(_BYTE_LEVEL_SPACE), token.endswith(suffix))
            for token in vocabulary
        ]
        return masks.T

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return {}


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 text can be split without changing its tokens."""
    inner = data[1:-1]
    whitespace = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 1
    after_word = _IS_VISIBLE_ASCII[data[whitespace - 1]]
    before_word = (data[whitespace] == ord(" ")) & _IS_WORD_START[data[whitespace + 1]]
    punct = np.flatnonzero((inner == ord(",")) | (inner == ord("."))) + 1
    return np.concatenate(
        [whitespace[after_word | before_word], punct[_IS_LETTER[data[punct - 1]]]]
    )
