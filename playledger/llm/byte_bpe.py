"""Byte-level BPE encoding and decoding, producing the same token ids as tiktoken.

Text is split into pre-tokens, which are encoded in two tiers: a minimal perfect hash resolves those
already in the vocabulary, and the rest go through heap-based BPE merging of their bytes.
Neither encoding nor decoding shuffles, and only the vocabulary is sent to the executors.

Ids are stored as packed little-endian unsigned 32-bit integers, which a trainer can memory-map
directly. `unpack_ids` and `pack_ids` convert to and from an array column.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.perfect_hash import PerfectHashTable
from playledger.llm.pre_tokens import PreTokenizer
from playledger.llm.texts import make_arrow_udf, sanitize_utf8

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_TYPE = np.dtype("<u4")
# Limits on each worker's pre-token cache: number of entries, and key length in characters.
_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_KEY_LENGTH = 32
_NO_TOKEN = -1
# `bytes.join` needs about 80 bytes of overhead per element, so long texts are joined in chunks.
_JOIN_CHUNK_SIZE = 2**14


def encode(
    text: Column | str, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode text as packed ids, without special tokens. Null or empty text yields no ids."""
    # Mark as nondeterministic, or Spark re-encodes the text for every Python UDF that reads the ids.
    encode_udf = make_arrow_udf(
        _make_encoder(ranks, pattern), "binary"
    ).asNondeterministic()
    return encode_udf(sanitize_utf8(text))


def decode(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode packed ids to bytes. Return null for null input, truncated ids or unknown ids."""
    return make_arrow_udf(_make_decoder(ranks), "binary")(token_ids)


def round_trip(
    text: Column | str, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode and decode text, returning a struct of `token_ids`, `n_tokens` and `decoded` bytes.

    This keeps one Python worker in memory per task, whereas chaining `encode` and `decode` keeps two.
    """
    encode_text = _make_encoder(ranks, pattern)
    decode_ids = _make_decoder(ranks)

    def encode_and_decode(value: str) -> tuple[bytes, int, bytes | None]:
        packed = encode_text(value)
        return packed, len(packed) // _ID_TYPE.itemsize, decode_ids(packed)

    schema = "token_ids binary, n_tokens long, decoded binary"
    return make_arrow_udf(encode_and_decode, schema).asNondeterministic()(
        sanitize_utf8(text)
    )


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id`, packed `token_ids` and `n_tokens` for every row, including duplicates."""
    encoded_df = docs.select(
        "doc_id", encode("text", ranks, pattern).alias("token_ids")
    )
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"length(token_ids) div {_ID_TYPE.itemsize}")
    )


def unpack_ids(token_ids: Column | str) -> Column:
    """Convert packed ids to an array. Null input returns null."""

    def unpack(packed: bytes | None) -> np.ndarray | None:
        return (
            None if packed is None else np.frombuffer(packed, _ID_TYPE).astype(np.int32)
        )

    return make_arrow_udf(unpack, "array<int>")(token_ids)


def pack_ids(ids: Column | str) -> Column:
    """Pack an array of ids, dropping null elements. A null array returns null."""

    def pack(values: list[int] | None) -> bytes | None:
        return None if values is None else np.array(values).astype(_ID_TYPE).tobytes()

    return make_arrow_udf(pack, "binary")(F.array_compact(ids))


def _make_encoder(ranks: Mapping[bytes, int], pattern: str) -> Callable[[str], bytes]:
    pre_tokenizer = PreTokenizer(pattern)
    # A Python worker reuses its copy of a broadcast variable, so the cache persists across tasks.
    cache_holder = SparkSession.active().sparkContext.broadcast([])

    def encode_text(text: str) -> bytes:
        if not cache_holder.value:
            cache_holder.value.append(_PreTokenCache(ranks))
        pre_tokens = pre_tokenizer.split(text)
        get_ids = cache_holder.value[0].__getitem__
        return b"".join(
            b"".join(map(get_ids, pre_tokens[chunk]))
            for chunk in _chunk_slices(len(pre_tokens))
        )

    return encode_text


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[bytes | None], bytes | None]:
    token_by_id = {rank: token for token, rank in ranks.items()}

    def decode_ids(packed: bytes | None) -> bytes | None:
        if packed is None or len(packed) % _ID_TYPE.itemsize:
            return None
        ids = np.frombuffer(packed, _ID_TYPE)
        chunks = (ids[chunk_slice].tolist() for chunk_slice in _chunk_slices(len(ids)))
        try:
            return b"".join(
                b"".join(map(token_by_id.__getitem__, chunk)) for chunk in chunks
            )
        except KeyError:
            return None

    return decode_ids


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _JOIN_CHUNK_SIZE)
        for start in range(0, size, _JOIN_CHUNK_SIZE)
    ]


class _PreTokenCache(dict):
    """Bounded cache mapping pre-tokens to packed ids, computed on a cache miss."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._whole_tokens = PerfectHashTable(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Merge table: `_merges[left_id][right_id]` is the merged token's id. The extra entry at
        # the end handles lookups of the `_NO_TOKEN` sentinel.
        self._merges: list[dict[int, int]] = [
            {} for _ in range(max(ranks.values()) + 2)
        ]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def __missing__(self, pre_token: str) -> bytes:
        raw_bytes = pre_token.encode()
        token_id = self._whole_tokens.get(raw_bytes)
        ids = self._merge(raw_bytes) if token_id is None else [token_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(pre_token) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[pre_token] = packed
        return packed

    def _merge(self, raw_bytes: bytes) -> list[int]:
        """Apply BPE merges, lowest rank first and leftmost on ties, in O(n log n) for n bytes.

        Tokens form a doubly linked list, and `pair_ranks` holds the rank of merging each token with
        its right neighbour. A heap entry encodes a rank and a position in one integer. It becomes
        stale once either token is merged with another, and is skipped when popped (lazy deletion).
        """
        merges, size = self._merges, len(raw_bytes)
        ids = [*map(self._byte_ids.__getitem__, raw_bytes), _NO_TOKEN]
        pair_ranks = [*map(dict.get, map(merges.__getitem__, ids), ids[1:]), None]
        prev_links = list(range(-1, size + 1))
        next_links = prev_links[2:]
        heap = [
            rank * size + left
            for left, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            if pair_ranks[left] != rank:
                continue
            prev_pos = prev_links[left]
            right = next_links[left]
            next_pos = next_links[left] = next_links[right]
            prev_links[next_pos] = left
            ids[left], ids[right], pair_ranks[right] = rank, _NO_TOKEN, None
            new_rank = pair_ranks[prev_pos] = merges[ids[prev_pos]].get(rank)
            if new_rank is not None:
                heappush(heap, new_rank * size + prev_pos)
            new_rank = pair_ranks[left] = merges[rank].get(ids[next_pos])
            if new_rank is not None:
                heappush(heap, new_rank * size + left)
        return [token for token in ids if token != _NO_TOKEN]
