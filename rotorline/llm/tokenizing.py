"""Encodes batches of texts with a tokenizer of the ``tokenizers`` library, remembering words."""

import json
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rotorline.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from rotorline.llm.words import SPACE, byte_class

# Bytes that start a character which is certainly not white space. In UTF-8, all white space
# beyond ASCII starts with C2, E1, E2 or E3.
_STARTS_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z]")
_SPLIT_PUNCTUATION = ".,"

_PIECES_PER_CALL = 256


class BatchTokenizer:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer starts afresh at a space before a visible character, and at a full
    stop or comma after a letter or digit. So texts are cut there, and a piece is encoded only
    if it is not remembered. Memory is bounded by ``max_ids`` remembered ids; beyond them, the
    newer half is forgotten. Any other kind of tokenizer is handed whole texts.
    """

    def __init__(self, definition: str, max_ids: int = 4_000_000):
        self._definition = definition
        self._max_ids = max_ids
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        self._piece_nos: dict[bytes, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def __reduce__(self):
        return type(self), (self._definition, self._max_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the offsets of the texts among them."""
        if not self._can_cut:
            return self._encode_whole(texts)
        data, text_offsets = to_byte_buffers(texts)
        cuts = _find_split_offsets(data, text_offsets)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        known = self._remember(pieces.dictionary)
        order = pieces.indices.to_numpy()
        starts = self._offsets[known]
        lengths = self._offsets[known + 1] - starts
        in_order = to_list_array(
            self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).take(order)
        offsets = in_order.offsets.to_numpy()[cuts.searchsorted(text_offsets)]
        return in_order.values.to_numpy(), offsets

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """The numbers under which the ids of these distinct pieces are kept from now on."""
        if len(self._ids) > self._max_ids:
            kept = int(np.searchsorted(self._offsets, self._max_ids // 2, "right")) - 1
            self._piece_nos = dict(islice(self._piece_nos.items(), kept))
            self._ids, self._offsets = (
                self._ids[: self._offsets[kept]],
                self._offsets[: kept + 1],
            )
        keys = pieces.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(
            map(self._piece_nos.get, keys, repeat(-1)), np.int64, len(keys)
        )
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._piece_nos) + np.arange(len(new))
        ids, offsets = self._encode_pieces(pieces.take(new))
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._piece_nos.update(zip(keys[new], count(len(self._piece_nos))))
        return numbers

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words as one text, and tell them apart again by the bytes of the tokens."""
        data, offsets = to_byte_buffers(pieces)
        starts = offsets[:-1]
        visible = _STARTS_VISIBLE[data.take(starts + 1, mode="clip")] & (
            np.diff(offsets) > 1
        )
        opens_call = ~((data[starts] == SPACE) & visible)
        opens_call[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(opens_call, True)])
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # One text per call, so that a task keeps to its own core.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """The offsets of the pieces that can be encoded apart."""
    before, after = data[:-1], data[1:]
    is_cut = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(before == SPACE)
    is_cut[spaces] = _STARTS_VISIBLE[after[spaces]]
    for stop in _SPLIT_PUNCTUATION.encode():
        ends = np.flatnonzero(after == stop)
        is_cut[ends + 1] = _LETTER_OR_DIGIT[before[ends]]
    is_cut[text_offsets] = True
    return np.flatnonzero(is_cut)


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether tokens spell out their bytes, and only the usual pattern decides where words end."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    altering = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(model.get(option) for option in altering)
        and all(map(_is_split_safe, definition.get("added_tokens") or ()))
    )


def _is_split_safe(added_token: dict) -> bool:
    content = added_token["content"]
    reaches_out = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        content.isascii()
        and set(content).isdisjoint(f" {_SPLIT_PUNCTUATION}")
        and not reaches_out
    )
