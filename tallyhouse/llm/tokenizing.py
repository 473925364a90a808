"""Executor-side tokenizers, loaded from ``tokenizers`` files (``.json``) or SentencePiece BPE models (``.model``)."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import offsets, slice_by_bytes

# Bytes of text that a task tokenizes per batch.
TEXT_AT_ONCE = 10 << 20

_ID_LISTS = pa.list_(pa.uint32())
_TEXTS_PER_CALL = 1024
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_TEXT = 256
_DIVIDER = " \x01 "
_PROBE = "It's  a\tTest,\n\n12 ÄÖ é\r\ńx (ΟΔΟΣ) \x0b\x0c 's 漢字 "


class Encoder(Protocol):
    """A tokenizer that adds no BOS, EOS or padding tokens and never truncates."""

    size: int
    # Splitting a text may change its tokenization within this many characters of the split point.
    margin: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return, for each token, the character span of the independently tokenized unit that it starts.

        The span is empty if the token does not start a unit.
        """


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file. It is serialized with the job, so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, *, by_word: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        ``by_word`` declares that the tokenizer discards whitespace and tokenizes each word independently. This
        enables per-word caching, which is several times faster. The assumption is validated on a sample text.
        """
        content = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        vocabulary = cls(name, content, by_word)
        sample = pa.array([_PROBE])
        if by_word and vocabulary.encoder().encode(sample) != cls(
            name, content
        ).encoder().encode(sample):
            raise ValueError(
                f"{name} does not tokenize words independently of the white space around them"
            )
        return vocabulary

    def encoder(self) -> Encoder:
        """Return the tokenizer, which is cached per process."""
        return _load_encoder(self)


def encode_documents(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` appended to each text, and the number of ids per text."""
    encoded = encoder.encode(texts)
    # Arrow's pool retains freed memory, and the worker is reused for other jobs that cannot use that memory.
    pa.default_memory_pool().release_unused()
    lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    return (
        np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id),
        lengths + 1,
    )


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each sequence as a binary value of little-endian uint32 integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


@lru_cache(maxsize=4)
def _load_encoder(vocabulary: Vocabulary) -> Encoder:
    if vocabulary.by_word:
        return _WordCache(
            _load_encoder(Vocabulary(vocabulary.name, vocabulary.content))
        )
    return (
        _SentencePieceEncoder if vocabulary.name.endswith(".model") else _JsonEncoder
    )(vocabulary.content)


def _encode_in_batches(encode_fn, texts: pa.Array) -> pa.ListArray:
    """Encode in small batches, since both libraries need on the order of 100 bytes of working memory per token."""
    batches = (
        batch
        for chunk in slice_by_bytes(texts)
        for batch in batched(texts[chunk].to_pylist(), _TEXTS_PER_CALL)
    )
    return pa.chunked_array(
        [pa.array(encode_fn(list(batch)), _ID_LISTS) for batch in batches], _ID_LISTS
    ).combine_chunks()


class _SentencePieceEncoder:
    """SentencePiece encoder. BPE merges apply across the whole text, so each token is its own span unit."""

    margin = 16

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_in_batches(
            lambda batch: [self._model.encode(text) for text in batch], texts
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        return self._model.encode_as_offset_mapping(text)["offsets"]


class _JsonEncoder:
    """Hugging Face ``tokenizers`` encoder. The pre-tokenizer splits the text into words, which are the span units."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.size = self._model.get_vocab_size()
        self.margin = max(
            [
                16,
                *(
                    len(token.content)
                    for token in self._model.get_added_tokens_decoder().values()
                ),
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        def encode_batch(batch: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self._model.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        return _encode_in_batches(encode_batch, texts)

    def spans(self, text: str) -> list[tuple[int, int]]:
        encoding = self._model.encode(text, add_special_tokens=False)
        spans = []
        for _, word_tokens in groupby(
            zip(encoding.word_ids, encoding.offsets), key=itemgetter(0)
        ):
            token_spans = [span for _, span in word_tokens]
            start = token_spans[0][0]
            stop = token_spans[-1][1]
            spans += [(start, stop)] + [(start, start)] * (len(token_spans) - 1)
        return spans


class _WordCache:
    """Encoder wrapper with a bounded LRU cache of token ids per word."""

    def __init__(self, encoder: Encoder):
        self.size = encoder.size
        self.margin = encoder.margin
        self.spans = encoder.spans
        self._encode = encoder.encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        self._last_seen = np.empty(0, np.int32)
        self._calls = 0
        self._divider = encoder.encode(pa.array([_DIVIDER])).flatten().to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.flatten())
        cache_indices = self._learn(dict_encoded.dictionary)
        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._forget()
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(misses))]
        )
        self._calls += 1
        self._last_seen = np.pad(self._last_seen, (0, len(misses)))
        self._last_seen[cache_indices] = self._calls
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in groups delimited by a rare token, which costs half as much as encoding them one by one."""
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
        ).astype(np.int32)
        word_groups = pa.ListArray.from_arrays(
            group_offsets, pc.binary_join_element_wise(words, "", _DIVIDER)
        )
        ids = self._encode(pc.binary_join(word_groups, "")).flatten().to_numpy()
        delimiter_positions = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(delimiter_positions) != len(words):
            return self._encode(words)
        word_offsets = np.append(
            0, delimiter_positions - np.arange(len(delimiter_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            word_offsets, np.delete(ids, delimiter_positions)
        )

    def _forget(self) -> None:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            candidates = np.flatnonzero(pc.binary_length(self._words).to_numpy() <= 32)
            retained = np.sort(
                candidates[
                    np.argsort(-self._last_seen[candidates], kind="stable")[
                        : _REMEMBERED_WORDS * 3 // 4
                    ]
                ]
            )
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._last_seen = self._last_seen[retained]
