"""Tokenization with a pretrained tokenizer file: `tokenizers` JSON or a SentencePiece model."""

import hashlib
import itertools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from stormledger.llm.tasks import get_bytes_and_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

Encoder = Callable[[pa.StringArray], pa.ListArray]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MEMO_BYTES = 64 << 20
_WORDS_PER_CALL = 64

# This worker process's most recently used encoder, keyed by version and reused across tasks.
_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file broadcast to the executors.

    `version` is a digest of the file contents and the tokenizer library's name and version.
    """

    version: str
    library: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a `.json` or `.model` file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a tokenizer file, or set TOKENIZER_DIR to its folder."
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(file.suffix)
        if library is None:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer.")
        content = file.read_bytes()
        library_version = f"{library} {metadata.version(library)}\n".encode()
        version = hashlib.sha256(library_version + content).hexdigest()
        return cls(version, library, spark.sparkContext.broadcast(content))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids, without added special tokens, truncation or padding."""
        if self.version not in _encoder_cache:
            load_encoder = (
                _load_json_encoder
                if self.library == "tokenizers"
                else _load_sentencepiece_encoder
            )
            _encoder_cache.clear()
            _encoder_cache[self.version] = load_encoder(self.content.value)
        return _encoder_cache[self.version](texts)


class _CachedWordEncoder:
    """Caches the encoding of each distinct word, for tokenizers whose tokens never span words.

    Nearly all words in a corpus are repeats, so this avoids most of the tokenizer's work. The
    cache is cleared when it exceeds `_MEMO_BYTES`.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.StringArray) -> pa.ListArray:
        # Encoding chunks of words is faster, and the tokenizer splits them at the same boundaries.
        data, byte_offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~_find_token_boundaries(data)[byte_offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in _build_string_array(
                data, byte_offsets[is_chunk_boundary]
            ).to_pylist()
        )
        ids = np.fromiter(itertools.chain.from_iterable(encodings), np.int32)
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at token boundaries; return the words and the index of each text's first word."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = _find_token_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return _build_string_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that no token spans.

    Boundaries fall before a space or line feed that is not preceded by whitespace, and before a
    full stop or comma that is preceded by a letter from a to z.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[3:] <= ord(".")) + 3
    prev3, prev2, prev1, current = (data[candidates - lag] for lag in (3, 2, 1, 0))
    # In UTF-8, all non-ASCII whitespace starts with byte C2 or a byte from E1 to E3.
    follows_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[candidates] = (is_space & ~follows_space) | (
        is_punctuation & follows_letter
    )
    return is_boundary


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, whose pre-tokenizer regex ends a token before a space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config["model"].get("type") == "BPE"
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        <= config["model"]["vocab"].keys()
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _load_json_encoder(content: bytes) -> Encoder:
    # Default to a single thread because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level_bpe(json.loads(content)):
        return _CachedWordEncoder(tokenizer)

    def encode_text(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    return lambda texts: pa.array(map(encode_text, texts.to_pylist()), _TOKEN_IDS_TYPE)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
    )
