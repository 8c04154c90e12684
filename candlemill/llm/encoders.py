"""Token counting on executors with a pretrained tokenizer: `tokenizers` for .json files, `sentencepiece` for .model."""

import hashlib
import os
from collections.abc import Callable
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.tokens import iter_text_batches

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORD_BATCH_BYTES = 1 << 23
_WORDS_PER_CALL = 4096
_WORD_CACHE_SIZE = 1 << 19


class TokenCounter:
    """A picklable token counter backed by a tokenizer file. Special tokens, truncation and padding are not applied.

    `version` is a hash of everything that affects the counts: the file content, library name and library version.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}: {path}"
            )
        self._library = _LIBRARIES[Path(path).suffix]
        self._content = Path(path).read_bytes()
        self._loaded: Callable[[pa.Array], list[int]] | None = None
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        self.version = hashlib.sha256(
            library_version.encode() + self._content
        ).hexdigest()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_loaded": None}

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each full text, or 0 for null."""
        self._loaded = self._loaded or self._load()
        return pa.array(self._loaded(texts), pa.int64())

    def _load(self) -> Callable[[pa.Array], list[int]]:
        if self._library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self._content)
            return _make_text_counter(
                lambda texts: processor.encode(texts, num_threads=1)
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _splits_on_word_boundaries(tokenizer):
            return _CachedWordTokenCounter(tokenizer)
        return _make_text_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )


def _make_text_counter(
    encode: Callable[[list[str]], list],
) -> Callable[[pa.Array], list[int]]:
    return lambda texts: [
        len(tokens)
        for batch in iter_text_batches(texts)
        for tokens in encode(batch.to_pylist())
    ]


def _splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether text can be split between a visible character and a following space without changing its tokens."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    consumes_spaces = any(
        " " in token.content or token.rstrip
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_byte_level and tokenizer.normalizer is None and not consumes_spaces


class _CachedWordTokenCounter:
    """Sums per-word token counts, encoding each distinct word once per batch and caching counts until the cache is full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> list[int]:
        return [
            count
            for batch in iter_text_batches(texts, _WORD_BATCH_BYTES)
            for count in self._count_texts(batch)
        ]

    def _count_texts(self, texts: pa.Array) -> list[int]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        content = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        byte_values = np.frombuffer(content, np.uint8)
        spaces = np.flatnonzero(byte_values[2:] == ord(" ")) + 2
        # Visible ASCII and two-byte characters from U+00C0 onward are never whitespace.
        prev_byte = byte_values[spaces - 1]
        lead_byte = byte_values[spaces - 2]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[
            spaces[
                ((prev_byte > 0x20) & (prev_byte < 0x7F))
                | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
            ]
        ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        counts = self._count_words(words.dictionary.to_numpy(zero_copy_only=False))[
            words.indices.to_numpy()
        ]
        return np.diff(
            np.append(0, np.cumsum(counts))[np.searchsorted(word_offsets, text_offsets)]
        ).tolist()

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            batch = words[indices].tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts[indices] = np.bincount(encoding.word_ids, minlength=len(batch))
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(
                    pair
                    for pair in zip(batch, counts[indices].tolist())
                    if len(pair[0]) <= 64
                )
        return counts
