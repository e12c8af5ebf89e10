"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from platewise.llm.batches import TextBuffer, to_binary_array, sizes_to_offsets
from platewise.llm.coded_words import DictionaryEncodedWords

_WORDS_PER_CALL = 64


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition and validate that it is a lossless byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_lossless = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_lossless:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _symbol_to_byte_map() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from U+0100 onward back to their bytes.

    Visible Latin-1 bytes represent themselves and need no mapping.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


class BatchEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    There is always a token boundary before a space that precedes a non-whitespace character.
    Texts are split at these boundaries, and each distinct word in a batch is tokenized once.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        # Disable the cache: it does not help on distinct words and would outlive the tokenizer in a reused worker.
        self._tokenizer.model._resize_cache(0)
        symbol_to_byte = _symbol_to_byte_map()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        vocabulary = self._tokenizer.get_vocab()
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            self.pieces[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(symbol_to_byte).encode("latin-1")
            )
        self._sizes = np.array([len(piece) for piece in self.pieces], np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and each text's offsets into it."""
        words = DictionaryEncodedWords.of(texts)
        first_word_codes = words.codes[words.offsets[words.offsets < len(words.codes)]]
        return words.replaced(self._encode_words(words.distinct, first_word_codes))

    def _encode_words(
        self, words: pa.Array, first_word_codes: np.ndarray
    ) -> pa.LargeListArray:
        """Return the token ids of each word, encoding several words per tokenizer call.

        The first word of a text may have no leading space, so it must start a new call.
        """
        data, offsets = TextBuffer.of(words)
        chunk_starts = np.union1d(
            np.arange(0, len(words), _WORDS_PER_CALL), first_word_codes
        )
        chunks = (
            to_binary_array(data, offsets[np.append(chunk_starts, len(words))])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.concatenate(
            [np.empty(0, "<u4"), *(np.array(chunk_ids, "<u4") for chunk_ids in encoded)]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._sizes[ids]), offsets), ids
        )
