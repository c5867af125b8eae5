"""Tokenize Arrow text batches into words and subwords without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# End-of-text sentinel appended to every text. It cannot collide with a real word.
END_TOKEN = ""

_CHUNK_BYTES = 8 * 2**20
# Matches a word with its leading space, or a continuation chunk of a very long word.
_WORD_PATTERN = r" ?[^ ]{1,64}| "


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded tokens for consecutive texts.

    The tokens of text i are `distinct[places[borders[i]:borders[i + 1]]]`.
    """

    distinct: pa.Array
    places: np.ndarray
    borders: np.ndarray


def split_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Split non-null texts on ASCII whitespace, in chunks of a few megabytes of whole texts.

    A-Z is lowercased, and `END_TOKEN` is appended to each text.
    """
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes):
        word_batch = _split_chunk(texts.slice(start, size))
        # Arrow would otherwise retain freed buffers, even while the worker is idle between tasks.
        pa.default_memory_pool().release_unused()
        yield word_batch


class SubwordEncoder:
    """Encodes words as byte-level BPE token ids, with one extra id for `END_TOKEN`."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self.opens_word = np.zeros(self.size, bool)
        self.opens_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` and return the concatenated subword ids and the word offsets."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        ids = self._encoding.encode_to_numpy(f" {joined}", disallowed_special=())
        ids = ids.astype(self.id_type)
        starts = np.flatnonzero(self.opens_word[ids])
        ids[starts[pc.binary_length(words).to_numpy() == 0]] = self.end_id
        return ids, np.append(starts, len(ids)).astype(np.int32)

    def pack(self, words: WordBatch) -> pa.Array:
        """Serialize the subword ids of each text into one binary value."""
        subword_ids, offsets = self.of_words(words.distinct)
        lengths = np.diff(offsets)[words.places]
        starts = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
        gather_indices = np.repeat(offsets[words.places] - starts[:-1], lengths)
        gather_indices += np.arange(len(gather_indices), dtype=np.int32)
        buffers = starts[words.borders] * self.id_type.itemsize, subword_ids.take(
            gather_indices
        )
        num_texts = len(words.borders) - 1
        return pa.Array.from_buffers(
            pa.binary(), num_texts, [None, *map(pa.py_buffer, buffers)]
        )


def unpack_subword_ids(
    packed: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `SubwordEncoder.pack` output into concatenated ids and text offsets."""
    lengths = pc.binary_length(packed).to_numpy() // id_type.itemsize
    ids = np.frombuffer(b"".join(text.as_buffer() for text in packed), id_type)
    return ids, np.cumulative_sum(lengths, include_initial=True)


def _split_chunk(texts: pa.Array) -> WordBatch:
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # A trailing space makes the split emit the empty end token. Empty texts already produce one.
    texts = pc.binary_join_element_wise(
        texts, END_TOKEN, pc.if_else(pc.equal(texts, ""), "", " ")
    )
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    )
