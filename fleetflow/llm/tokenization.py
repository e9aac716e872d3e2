"""Byte-level BPE encoding with a word cache, so each distinct word is tokenized only once."""

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 24 * 1024**2
BYTES_PER_STEP = 3 * 1024**2
WORD_ENDINGS = ".,\n"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_CODE_POINT = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class WordCachingEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges across the boundary before a space followed by a printable
    character, or between a letter and punctuation. Texts are split at these boundaries, and the
    token ids of the resulting words are cached up to ``MAX_CACHE_BYTES``. An encoder created on the
    driver can be used in tasks; executors do not need the tokenizer file.

    ``path`` points to a ``tokenizers`` file and defaults to ``byte_bpe_50k.json`` in the directory
    set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.special_strings = [token.content for token in added_tokens]
        if (
            tokenizer.normalizer is not None
            or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
            or any(
                s.isalpha() or set(s) & set(f" {WORD_ENDINGS}")
                for s in self.special_strings
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            UNICODE_SPACE_LEAD_BYTES + [s.encode()[0] for s in self.special_strings]
        ] = False
        self.vocabulary_size = tokenizer.get_vocab_size()
        # Python workers reuse broadcast values, so the word cache persists across tasks.
        words = pa.array([], pa.large_string())
        token_ids = pa.array([], pa.large_list(pa.uint32()))
        self._shared = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, words=words, ids=token_ids)
        )

    def decode(self, token_ids: np.ndarray) -> str:
        return self._shared.value.tokenizer.decode(
            token_ids.tolist(), skip_special_tokens=False
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null text.

        Encoding uses many times the input's memory, so it runs in chunks of about ``BYTES_PER_STEP``.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // BYTES_PER_STEP
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        ):
            yield from self._encode_step(texts[start:end])

    def _encode_step(self, texts: pa.Array) -> list[np.ndarray]:
        if not pc.sum(pc.binary_length(texts)).as_py():
            return [np.empty(0, np.uint32)] * len(texts)
        _, offsets_buf, data_buf = texts.buffers()
        text_offsets = np.frombuffer(offsets_buf, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buf, np.uint8)[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._opens_word[data[1:][space_positions]]
        for ending in WORD_ENDINGS:
            positions = np.flatnonzero(data == ord(ending))
            prev_lowercase = data[positions - 1] | 0x20
            is_boundary[positions] = (prev_lowercase >= ord("a")) & (
                prev_lowercase <= ord("z")
            )
        is_boundary[text_offsets - 1] = (
            False  # Lookahead from a text's last byte reads the next text
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()

        token_ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets)
        ]
        return np.split(token_ids.values.to_numpy(), token_offsets[1:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache = self._shared.value
        # Building a hash table of the few requested words is cheaper than one of the whole cache.
        request_indices = pc.index_in(cache.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache.words) + np.arange(len(new_words))

        model = cache.tokenizer.model
        flat_ids = array("I")
        offsets = array("q", [0])
        for word in new_words.to_numpy(zero_copy_only=False):
            # Alphabetic words can skip pre-tokenization, which dominates the tokenizer's runtime.
            if word.removeprefix(" ").isalpha():
                byte_level_word = (
                    word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
                )
                flat_ids.extend([token.id for token in model.tokenize(byte_level_word)])
            else:
                flat_ids.extend(
                    cache.tokenizer.encode(word, add_special_tokens=False).ids
                )
            offsets.append(len(flat_ids))
        new_ids = pa.LargeListArray.from_arrays(np.array(offsets), np.array(flat_ids))
        token_ids = pa.concat_arrays([cache.ids, new_ids])
        if token_ids.nbytes + cache.words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            cache.words, cache.ids = (
                pa.concat_arrays([cache.words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)
