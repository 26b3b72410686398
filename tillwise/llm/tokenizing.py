"""Encode text to token ids from a `tokenizers` definition, caching the encoding of each word."""

import json
import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm import arrays
from tillwise.llm.texts import Texts, build_byte_class_table

REMEMBERED_BYTES = 24 << 20
WORDS_PER_CALL = 1 << 8
# The last class holds the lead bytes of multi-byte characters that cannot be whitespace.
_LETTER, _MARK, _SPACE, _NEWLINE, _OTHER = range(1, 6)
_KINDS = build_byte_class_table(
    rb"[0-9A-Za-z]", rb"[!-~]", rb" ", rb"\n", rb"[\xC3-\xE0\xE4-\xFF]"
)


class Encoder:
    """Caching encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level BPE pre-tokenizes text into words before applying merges. Texts are split at
    guaranteed word boundaries, each distinct word is encoded once, and the most frequently used
    words are cached. All other tokenizers encode the full text.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        # Added tokens are matched before pre-tokenization, so never split next to their punctuation.
        self._kinds = bytearray(_KINDS)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for byte in re.sub(rb"[0-9A-Za-z]", b"", token.content.encode()):
                self._kinds[byte] = 0
        token_ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in token_ids]
        )
        self.spellings = [
            self._tokenizer.decode([i], skip_special_tokens=False) for i in token_ids
        ]
        self._known = self._encoded(pa.array([], pa.large_binary()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the concatenated token ids and each text's offset."""
        if not self._by_words:
            encoded = [
                self._ids([text.decode()]) for text in texts.to_arrow().to_pylist()
            ]
            token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            return token_ids, arrays.lengths_to_offsets(
                [len(text_ids) for text_ids in encoded]
            )
        split_points = self._cuts(texts)
        words = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        encoded = self._look_up(words.dictionary, np.bincount(words.indices)).take(
            words.indices
        )
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, texts.offsets)
        ]
        return encoded.values.to_numpy(), offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets at which the texts can safely be split.

        Splits fall before a word's leading space, between an alphanumeric character and
        punctuation, and on both sides of an isolated newline.
        """
        byte_classes = np.frombuffer(
            b"\0" + texts.data.tobytes().translate(self._kinds) + b"\0", np.uint8
        )
        is_non_space = (
            (byte_classes == _LETTER)
            | (byte_classes == _MARK)
            | (byte_classes == _OTHER)
        )
        previous = byte_classes[:-2]
        current = byte_classes[1:-1]
        is_isolated_newline = (
            (current == _NEWLINE) & is_non_space[:-2] & is_non_space[2:]
        )
        is_split = np.append(False, is_isolated_newline)
        is_split[:-1] |= is_isolated_newline | (current == _SPACE) & is_non_space[2:]
        is_split[:-1] |= (previous == _LETTER) & (current == _MARK)
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, words: pa.Array, counts: np.ndarray) -> pa.LargeListArray:
        """Return the token ids of distinct words via the LFU cache, adding `counts` to their usage."""
        if self._known.nbytes > REMEMBERED_BYTES:
            word_bytes = np.diff(Texts.of(self._known["word"]).offsets)
            # A cache entry holds the word, four bytes per token id, and two offsets.
            entry_sizes = word_bytes + 4 * np.diff(self._known["ids"].offsets) + 16
            by_frequency = np.argsort(-self._uses, kind="stable")
            retained = by_frequency[
                np.cumsum(entry_sizes[by_frequency]) <= REMEMBERED_BYTES * 3 // 4
            ]
            self._known, self._uses = self._known.take(retained), self._uses[retained]
        cache_indices = arrays.find_indices(self._known["word"], words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._encoded(words.take(misses))]
        )
        self._uses = np.append(self._uses, np.zeros_like(misses))
        self._uses[cache_indices] += counts
        return self._known["ids"].take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in batches, recovering word boundaries from the tokens' byte lengths."""
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(strings), WORDS_PER_CALL)
        )
        token_ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[token_ids])
        offsets = np.searchsorted(token_offsets, Texts.of(words).offsets)
        return pa.record_batch(
            {"word": words, "ids": pa.LargeListArray.from_arrays(offsets, token_ids)}
        )

    def _ids(self, parts: Sequence[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([parts], **options)[0].ids


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"[<\[][!-~]*", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
