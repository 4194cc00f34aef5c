"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelsmith.llm.words import RaggedArray

ID_TYPE = np.dtype("<u4")

# Each cached word takes about 40 bytes. Above this limit, the newer half of the cache is evicted.
MAX_REMEMBERED_WORDS = 1_500_000
# Small enough for the encodings to stay in the CPU cache until their ids are read.
ENCODE_BATCH_SIZE = 128

SENTENCE_PUNCTUATION = ".,;:!?"

# Tokenizer file steps for which encoding lowercased words and punctuation separately matches encoding the whole text.
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts on executors, without adding the tokenizer's special tokens, and appends ``end_id``.

    The tokenizer file is read once and broadcast. Python workers retain broadcast values between tasks, so the loaded
    tokenizer and its word cache are reused.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text("utf-8")}
        )
        self.end_id = end_id

    def narrowest_id_type(self) -> np.dtype:
        """Return uint16 if every token id fits, as it does for most vocabularies, and uint32 otherwise."""
        vocabulary = Tokenizer.from_str(self._shared.value["definition"]).get_vocab()
        return (
            np.dtype("<u2")
            if max(self.end_id, *vocabulary.values()) < 1 << 16
            else ID_TYPE
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = CachingTokenizer(state["definition"])
        ids = state["tokenizer"].encode(texts)
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )


class CachingTokenizer:
    """Produces the same ids as the underlying tokenizer, caching them per distinct word when that is safe.

    Caching is enabled if the tokenizer declares only steps known to lowercase, drop whitespace and split off
    punctuation. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Words with only a-z can skip normalization and pre-tokenization, unless they could contain an added token.
        self._plain = (
            self._tokenizer
            if any(map(bytes.isalpha, self._added))
            else Tokenizer(self._tokenizer.model)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = _batch_encode((self._tokenizer, self._words))
        self.by_word = _supports_word_caching(json.loads(definition))

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._encode_by_word(texts)
            if self.by_word
            else _batch_encode((self._tokenizer, texts))
        )

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        words, word_offsets = self._cut(RaggedArray.from_strings(texts))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(ids.values, ids.offsets[word_offsets])

    def _cut(self, texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into lowercased words and trailing punctuation. Also return each text's first word index."""
        lowered = texts.values.tobytes().lower()
        # Preserve case before a non-ASCII character, which may be a combining accent that composes with only one case.
        keep_case = np.append(texts.values[1:] > 127, True)[: len(lowered)]
        is_space = _byte_mask(lowered, string.whitespace)
        is_word_start = _byte_mask(lowered, SENTENCE_PUNCTUATION)
        is_word_start[1:] &= _byte_mask(lowered, string.ascii_lowercase)[:-1]
        is_word_start[1:] |= is_space[:-1]
        # Added tokens are matched before normalization, so texts that may contain one are left intact.
        if any(token in lowered for token in self._added):
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                if any(token in lowered[start:end] for token in self._added):
                    (
                        keep_case[start:end],
                        is_space[start:end],
                        is_word_start[start:end],
                    ) = (True, False, False)
        is_word_start[texts.offsets[texts.offsets < len(lowered)]] = True
        non_space = ~is_space
        data = np.where(keep_case, texts.values, np.frombuffer(lowered, np.uint8))[
            non_space
        ]
        words = RaggedArray(
            data, np.append(np.flatnonzero(is_word_start[non_space]), len(data))
        )
        return words.to_binary().view(pa.string()), np.searchsorted(
            np.flatnonzero(is_word_start & non_space), texts.offsets
        )

    def _recall(self, words: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._words = self._words[: MAX_REMEMBERED_WORDS // 2]
            self._word_ids = self._word_ids.take(np.arange(len(self._words)))
        # Probe the small input with the cached words to avoid building a hash table over the large cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), "^[a-z]+$"))
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        n_plain = int(is_plain.sum())
        new_words, cache_indices[misses] = words.take(misses), len(
            self._words
        ) + np.arange(len(misses))
        cached_ids = self._word_ids
        new_ids = _batch_encode(
            (self._plain, new_words[:n_plain]), (self._tokenizer, new_words[n_plain:])
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = RaggedArray(
            np.append(cached_ids.values, new_ids.values),
            np.append(cached_ids.offsets, new_ids.offsets[1:] + cached_ids.offsets[-1]),
        )
        return self._word_ids.take(cache_indices)


def _supports_word_caching(config: dict) -> bool:
    normalizers = _flatten_steps(config.get("normalizer"))
    pre_tokenizers = _flatten_steps(config.get("pre_tokenizer"))
    # Normalization can produce these tokens from other characters, which a search of the raw text would miss.
    normalized_tokens = [
        token["content"]
        for token in config.get("added_tokens", ())
        if token.get("normalized")
    ]
    return (
        _LOWERCASE in normalizers
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            _BYTE_LEVEL_PRE_TOKENIZER.items() <= step.items()
            for step in pre_tokenizers[1:]
        )
        and all(token.isascii() and token.isalpha() for token in normalized_tokens)
        and not config["model"].get("dropout")
    )


def _flatten_steps(config: dict | None) -> list[dict]:
    if config and config["type"] == "Sequence":
        children = config.get("normalizers", config.get("pretokenizers"))
        return [step for child in children for step in _flatten_steps(child)]
    return [config] if config else []


def _batch_encode(*requests: tuple[Tokenizer, pa.Array]) -> RaggedArray:
    """Encode each array of strings with its paired tokenizer, returning one row of token ids per string."""
    values, lengths = [np.empty(0, ID_TYPE)], []
    for tokenizer, strings in requests:
        for start in range(0, len(strings), ENCODE_BATCH_SIZE):
            batch = (
                strings[start : start + ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths.extend(map(len, ids))
    return RaggedArray.from_lengths(np.concatenate(values), np.array(lengths, np.int64))


def _byte_mask(data: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(
            bytes(chr(byte) in characters for byte in range(256))
        ),
        bool,
    )
