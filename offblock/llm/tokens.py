"""Byte-level BPE tokenization, splitting text only at boundaries that leave its token ids unchanged.

These tokenizers never merge across the end of a run of visible characters, nor between a letter and a
comma or full stop. This module calls the spans between such boundaries words. A word includes its leading
whitespace, and encoding each word separately gives the same token ids as encoding the whole text.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from offblock.llm.batches import to_list_array, sizes_to_offsets, runs

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A space followed by Latin, Greek or Cyrillic letters: a word that the pre-tokenizer regex does not split.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-џ]+$"

_CALL_BYTES, _JOINED_WORDS = 2**16, 32
_MAX_CACHED_WORDS = 1_500_000


def load_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default of ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.

    Raises ValueError unless the tokenizer is a lossless byte-level BPE, for which word cuts are exact.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normalizer, prefix space or dropout"
        )
    for token in config["added_tokens"]:
        spans_words = any(char.isspace() or char in ",." for char in token["content"])
        if spans_words or token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(
                f"the added token {token['content']!r} reaches across word boundaries"
            )
    return tokenizer_json


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    id_to_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        id_to_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else token.translate(codepoint_to_byte).encode("latin-1")
        )
    return id_to_bytes


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find the word boundaries detectable without decoding the UTF-8. A missed boundary only makes a word longer."""
    is_boundary = np.zeros(len(data) + 1, bool)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No whitespace character starts with these lead bytes.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible_char[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (
        data[:-2] <= 0xEF
    )
    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that concatenate back to the original. Nulls are treated as empty."""
    data, text_offsets = to_utf8_buffers(texts)
    word_offsets = _word_offsets(data, text_offsets)
    return to_list_array(
        from_utf8_buffers(data, word_offsets),
        np.searchsorted(word_offsets, text_offsets),
    )


def _ambiguous_boundaries(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the boundaries between concatenated words where the pre-tokenizer regex might not split."""
    return edges[~np.isin(edges, _word_offsets(data, edges[:0]), kind="table")]


def _subsample_boundaries(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.append(edges[:-1:_JOINED_WORDS], len(data))


class Encoder:
    """A tokenizer wrapper with a per-task word cache. It does not insert special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str, special_tokens: tuple[str, ...] = ()):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(special_tokens))
        id_to_bytes = token_bytes(self._tokenizer)
        model = self._tokenizer.model
        self._widths = np.array([len(token) for token in id_to_bytes])
        merges_only = isinstance(model, BPE) and not model.ignore_merges
        self._stops_at_spaces = merges_only and not any(
            b" " in token.lstrip(b" ") for token in id_to_bytes
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _encode_joined(
        self, words: pa.Array, select_edges: Callable, use_pattern: bool
    ) -> pa.ListArray:
        """Encode concatenated words, split only where `select_edges` specifies, as long strings tokenize faster."""
        self._tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=use_pattern
        )
        data, offsets = to_utf8_buffers(words)
        id_chunks = [np.empty(0, np.int32)]
        for word_slice in runs(np.diff(offsets), _CALL_BYTES):
            joined = data[offsets[word_slice.start] : offsets[word_slice.stop]]
            edges = select_edges(
                joined,
                offsets[word_slice.start : word_slice.stop + 1]
                - offsets[word_slice.start],
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [from_utf8_buffers(joined, edges).to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, bypassing the cache.

        If no merge spans a space, plain words can skip the pre-tokenizer regex, which halves the encoding time.
        """
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._stops_at_spaces
        )
        encoded_groups = [
            self._encode_joined(
                words.filter(is_plain), _subsample_boundaries, use_pattern=False
            ),
            self._encode_joined(
                words.filter(~is_plain), _ambiguous_boundaries, use_pattern=True
            ),
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Only cache misses are tokenized, once per distinct word."""
        if len(self._words) > _MAX_CACHED_WORDS:
            # Keep the oldest entries, since the words seen first tend to be the most frequent.
            self._words, self._word_ids = (
                self._words[: _MAX_CACHED_WORDS // 2],
                self._word_ids[: _MAX_CACHED_WORDS // 2],
            )
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the requested words rather than the cache, to keep it small.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_indices).take(dict_encoded.indices)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text. Nulls are treated as empty."""
        words = split_words(texts)
        ids = self.look_up(words.values)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )
