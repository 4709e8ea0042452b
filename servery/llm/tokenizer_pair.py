"""Encode chunks of texts with both a byte-level BPE tokenizer and a SentencePiece model.

Neither produces tokens that span a word and the following space. Texts are therefore split at those boundaries
and each distinct word is encoded once, which gives the same tokens as encoding full texts but is much faster.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from servery.llm.words import to_list_array, chunk_slices, offsets

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Words are deduplicated before encoding within batches of this many bytes of text.
_VOCABULARY_BYTES = 2**24
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of tokenizer A's JSON file and tokenizer B's model file, so executors need no local copies."""

    byte_level: bytes
    sentence_piece: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentence_piece_path: str) -> "TokenizerFiles":
        return cls(
            Path(byte_level_path).read_bytes(), Path(sentence_piece_path).read_bytes()
        )


class Tokens(NamedTuple):
    """One tokenizer's output for a chunk: token ids, end byte offsets, and the token offsets of each word and text."""

    ids: np.ndarray
    ends: np.ndarray
    word_borders: np.ndarray
    text_borders: np.ndarray


class _ByteLevelTokenizer:
    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "Tokenizer A must be a plain byte-level tokenizer that splits words at blanks."
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 256)
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches to reduce call overhead. A word with trailing whitespace ends its batch."""
        trailing_space_indices = np.flatnonzero(
            pc.match_substring_regex(words, r"[\p{Z}\p{Cc}]$")
        )
        batch_offsets = np.union1d(
            np.arange(0, len(words), _WORDS_PER_CALL),
            np.append(trailing_space_indices + 1, len(words)),
        )
        batch_texts = pc.binary_join(
            to_list_array(words, batch_offsets), ""
        ).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batch_texts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                offsets(_byte_lengths(self.spellings)[ids]),
                offsets(_byte_lengths(words)),
            ),
        )


class _SentencePieceTokenizer:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
            raise ValueError(
                "Tokenizer B must not have pieces that span several words."
            )
        self.spellings = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words after stripping the leading space, which the model adds itself."""
        stripped = pc.utf8_slice_codeunits(words, 1)
        list_type = pa.list_(pa.int32())
        batches = (
            stripped[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(stripped), _WORDS_PER_CALL)
        )
        encoded = [
            pa.array(self._model.encode(batch, num_threads=1), list_type)
            for batch in batches
        ]
        return pa.chunked_array(encoded, list_type).combine_chunks()


class TokenizerPair:
    """Both tokenizers, loaded for one task."""

    def __init__(self, files: TokenizerFiles):
        self._sides = (
            _ByteLevelTokenizer(files.byte_level),
            _SentencePieceTokenizer(files.sentence_piece),
        )

    def encode(self, texts: pa.Array) -> Iterator[list[Tokens]]:
        """Yield the tokens from A and B for each chunk, with a space prepended to each text.

        A text gets no tokens from either tokenizer if it is empty or does not round-trip byte for byte through both.
        """
        for batch in (texts[span] for span in chunk_slices(texts, _VOCABULARY_BYTES)):
            words, text_offsets = _split_before_spaces(batch)
            dictionary_array = words.dictionary_encode()
            vocabulary, word_ids = (
                dictionary_array.dictionary.cast(pa.string()),
                dictionary_array.indices.to_numpy(),
            )
            encodings = [
                (tokenizer.encode(vocabulary), tokenizer.spellings)
                for tokenizer in self._sides
            ]
            is_lossless = np.all(
                [
                    _is_lossless_encoding(vocabulary, *encoding)
                    for encoding in encodings
                ],
                axis=0,
            )
            for chunk in chunk_slices(batch):
                chunk_word_ids, word_counts = (
                    word_ids[text_offsets[chunk.start] : text_offsets[chunk.stop]],
                    np.diff(text_offsets)[chunk],
                )
                word_to_text = np.repeat(np.arange(len(word_counts)), word_counts)
                word_counts[word_to_text[~is_lossless[chunk_word_ids]]] = 0
                yield [
                    _build_tokens(
                        chunk_word_ids[word_counts[word_to_text] > 0],
                        word_counts,
                        *encoding
                    )
                    for encoding in encodings
                ]


def _is_lossless_encoding(
    words: pa.Array, encoded: pa.ListArray, token_bytes: pa.Array
) -> np.ndarray:
    decoded = pc.binary_join(
        to_list_array(token_bytes.take(encoded.values), encoded.offsets), b""
    )
    return np.asarray(pc.equal(decoded, words.cast(pa.binary())))


def _build_tokens(
    word_ids: np.ndarray,
    word_counts: np.ndarray,
    encoded: pa.ListArray,
    token_bytes: pa.Array,
) -> Tokens:
    word_tokens = encoded.take(word_ids)
    ids = word_tokens.values.to_numpy()
    word_offsets = word_tokens.offsets.to_numpy().astype(np.int64)
    return Tokens(
        ids,
        np.cumsum(_byte_lengths(token_bytes)[ids], dtype=np.int32),
        word_offsets,
        word_offsets[offsets(word_counts)],
    )


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, each with its leading space, and the word offset of each text.

    A run of whitespace may become one token, so never split after a character that might be whitespace:
    up to U+0020, U+0080 to U+00BF, or U+1000 to U+3FFF. A text's trailing space stays with its last word.
    """
    prefixed_texts = [
        text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_offsets = offsets([len(text) for text in prefixed_texts])
    data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
    is_boundary = np.append(data == 0x20, False)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)
