"""Binary file format for token id shards. All numbers are 64-bit little-endian.

words            concatenated token ids of all documents, in Simple-8b blocks
block offsets    word offset of each block, followed by the total word count
token offsets    token offset of each document, followed by the total token count
document ids     null ids are stored as zero
null bitmap      one bit per document, set if its id is null, padded to a word boundary
trailer          block count, document count and magic bytes
"""

import numpy as np
import pyarrow as pa

from rotorline.llm import simple8b
from rotorline.llm.arrays import lengths_to_offsets
from rotorline.llm.simple8b import BLOCK_VALUES

MAGIC = b"S8BTOK01"
_WORD_BYTES = 8
_TRAILER_BYTES = 2 * _WORD_BYTES + len(MAGIC)


class ShardWriter:
    """Streams documents to a file, buffering only index data and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile):
        self.n_docs = self.n_tokens = self._n_words = 0
        self._stream = stream
        self._waiting = np.empty(0, np.uint32)
        self._block_offsets = []
        self._lengths = []
        self._doc_ids = []

    def add(self, doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated ``tokens`` and per-document ``lengths``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_docs += len(doc_ids)
        self.n_tokens += len(tokens)
        tokens = np.concatenate([self._waiting, tokens])
        full_blocks, self._waiting = np.split(
            tokens, [len(tokens) - len(tokens) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the index sections and trailer."""
        self._write_blocks(self._waiting)
        block_offsets = np.concatenate([*self._block_offsets, [self._n_words]])
        doc_ids = pa.concat_arrays(self._doc_ids)
        is_null = np.pad(doc_ids.is_null(), (0, -self.n_docs % 64))
        sections = (
            block_offsets,
            lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0),
            np.packbits(is_null, bitorder="little").view("<i8"),
            [len(block_offsets) - 1, self.n_docs],
        )
        self._stream.write(np.concatenate(sections, dtype="<i8").tobytes() + MAGIC)

    def _write_blocks(self, tokens: np.ndarray) -> None:
        words, block_offsets = simple8b.encode(tokens)
        self._stream.write(words.astype("<u8").tobytes())
        self._block_offsets.append(self._n_words + block_offsets)
        self._n_words += len(words)


class ShardReader:
    """Random-access shard reader that decodes only the blocks it needs. Does not require Spark.

    Document ``i`` has id ``doc_ids[i]`` and token range ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < 0 or not file.read_at(
            _TRAILER_BYTES, trailer_offset
        ).endswith(MAGIC):
            raise ValueError("not a finished shard of token ids")
        n_blocks, n_docs = self._numbers(trailer_offset // _WORD_BYTES, 2).tolist()
        bounds = np.cumsum([n_blocks + 1, n_docs + 1, n_docs, -(-n_docs // 64)])
        sections = np.split(
            self._numbers(trailer_offset // _WORD_BYTES - bounds[-1], bounds[-1]),
            bounds[:-1],
        )
        self._block_offsets, self.offsets, doc_ids, null_bitmap = sections
        is_null = np.unpackbits(
            null_bitmap.view(np.uint8), count=n_docs, bitorder="little"
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, with offsets relative to the shard."""
        start_word, stop_word = self._block_offsets[
            [start // BLOCK_VALUES, -(-stop // BLOCK_VALUES)]
        ]
        values = simple8b.decode(
            self._numbers(start_word, stop_word - start_word).view("<u8")
        )
        return values[start % BLOCK_VALUES :][: stop - start].astype("<u4")

    def _numbers(self, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * _WORD_BYTES, word_offset * _WORD_BYTES), "<i8"
        )
