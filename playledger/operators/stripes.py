"""The two executor-side steps of `cooccurrence`: counting stripes and merging them.

A game's *stripe* holds its co-owned games and their co-occurrence counts (Lin and Dyer,
"Data-Intensive Text Processing with MapReduce", 2010). Its length is bounded by the catalogue size.
Each chunk emits at most one stripe per game, so popular games do not skew the number of stripes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A stripe's parallel arrays are serialized as binary, which Spark shuffles without decoding.
_ARRAY_DTYPES = {"others": np.int64, "marks": np.int8, "counts": np.int32}
STRIPE_SCHEMA = pa.schema(
    {"game_id": pa.int64(), **dict.fromkeys(_ARRAY_DTYPES, pa.binary())}
)
PARTNERS_SCHEMA = pa.schema(
    {
        "game_id": pa.int64(),
        "others": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)

# Number of ownership rows a task aggregates at once. Each uses about 100 bytes of working memory.
ROWS_PER_CHUNK = 500_000
# Number of stripes or partner lists held as Python objects at once.
_GAMES_PER_BATCH = 64


def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build stripes for `counted` games from ownership rows sorted by `profile_id` and `part`."""
    stripes = (
        stripe
        for chunk in _chunk_by_library(batches)
        for stripe in _build_stripes(chunk)
    )
    return _rows_to_batches(stripes, STRIPE_SCHEMA)


def merge(
    leaders: pa.Table, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge stripes sorted by `game_id` and return the top `limit` co-owned games for each game."""
    by_game = groupby(_batches_to_rows(batches), key=itemgetter("game_id"))
    return _rows_to_batches(
        (
            _select_top_partners(game_id, stripes, leaders, limit)
            for game_id, stripes in by_game
        ),
        PARTNERS_SCHEMA,
    )


def _chunk_by_library(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into chunks of bounded size that end on library boundaries."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_CHUNK:
            chunk = pa.Table.from_batches(buffer)
            last_start = _find_library_boundaries(chunk)[-2]
            if last_start:
                yield chunk[:last_start]
                buffer = chunk[last_start:].to_batches()
                num_rows = num_rows - last_start
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _build_stripes(chunk: pa.Table) -> Iterator[dict]:
    game_ids, first_rows, codes = np.unique(
        chunk["game_id"], return_index=True, return_inverse=True
    )
    bitmasks = chunk["mark"].to_numpy()[first_rows]
    offsets = _find_library_boundaries(chunk)
    counted_rows = np.flatnonzero(chunk["counted"])
    counted_rows = counted_rows[np.argsort(codes[counted_rows])]
    library_indices = np.searchsorted(offsets, counted_rows, side="right") - 1
    counted_codes, starts = np.unique(codes[counted_rows], return_index=True)
    for game_id, libraries in zip(
        game_ids[counted_codes], np.split(library_indices, starts[1:])
    ):
        sizes = offsets[libraries + 1] - offsets[libraries]
        # Concatenate the row indices of all libraries that contain this game.
        row_indices = np.arange(sizes.sum()) + np.repeat(
            offsets[libraries + 1] - sizes.cumsum(), sizes
        )
        other_codes, counts = np.unique(codes[row_indices], return_counts=True)
        yield {
            "game_id": game_id,
            "others": game_ids[other_codes].tobytes(),
            "marks": bitmasks[other_codes].tobytes(),
            "counts": counts.astype(_ARRAY_DTYPES["counts"]).tobytes(),
        }


def _select_top_partners(
    game_id: int, stripes: Iterable[dict], leaders: pa.Table, limit: int
) -> dict:
    """Select a game's top partners, summing stripes incrementally to keep memory O(catalogue)."""
    other_ids = leaders["game_id"].to_numpy()
    bitmasks = leaders["mark"].to_numpy()
    counts = np.zeros(len(other_ids), np.int64)
    for stripe in stripes:
        stripe_arrays = (
            np.frombuffer(stripe[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        other_ids, bitmasks, counts = map(
            np.concatenate, zip([other_ids, bitmasks, counts], stripe_arrays)
        )
        order = np.argsort(other_ids, kind="stable")
        starts = _find_group_boundaries(other_ids[order])[:-1]
        other_ids = other_ids[order[starts]]
        bitmasks = bitmasks[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    counts += np.bitwise_count(bitmasks & bitmasks[other_ids == game_id])
    partner_indices = np.flatnonzero((other_ids != game_id) & (counts > 0))
    top_indices = partner_indices[
        np.argsort(-counts[partner_indices], kind="stable")[:limit]
    ]
    return {
        "game_id": game_id,
        "others": other_ids[top_indices],
        "counts": counts[top_indices],
    }


def _find_library_boundaries(chunk: pa.Table) -> np.ndarray:
    return _find_group_boundaries(
        chunk["profile_id"].to_numpy(), chunk["part"].to_numpy()
    )


def _find_group_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each group of consecutive equal rows, then the total row count."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _GAMES_PER_BATCH):
            yield from batch.slice(start, _GAMES_PER_BATCH).to_pylist()


def _rows_to_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _GAMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
