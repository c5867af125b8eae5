"""Document fingerprints from a homomorphic multiset hash, using only native Spark expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors
modulo a power of two (Bellare and Micciancio, 1997). The hash is order-independent, paragraphs are
inserted or deleted by addition or subtraction, and document fingerprints sum to the fingerprint of
their corpus.

The first lanes hold uniform values modulo 2 ** 32 and determine equality. The others accumulate +1
or -1 per paragraph, modulo 2 ** 16, forming the random projection used by `estimate_similarity`.
The hash resists accidental collisions, but not adversarial ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import empty_if_null

UNIFORM_LANES = 16
SIGN_LANES = 64
LANES = UNIFORM_LANES + SIGN_LANES

_UNIFORM_BITS = 32
_SIGN_BITS = 16


def split_paragraphs(text: Column | str) -> Column:
    """Split on line feeds into non-empty, untrimmed paragraphs. Null text gives an empty array."""
    return F.array_remove(F.split(empty_if_null(text), "\n"), "")


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text. All lanes are 0 for null or empty text."""
    return add_paragraphs(
        F.array_repeat(F.lit(0).cast("long"), LANES), split_paragraphs(text)
    )


def add_paragraphs(lanes: Column | str, paragraphs: Column | str) -> Column:
    """Add an array of paragraphs to a fingerprint. Nulls are ignored."""
    return _accumulate_hashes(lanes, paragraphs, 1)


def delete(lanes: Column | str, paragraphs: Column | str) -> Column:
    """Remove an array of paragraphs from a fingerprint."""
    return _accumulate_hashes(lanes, paragraphs, -1)


def update_fingerprint(
    lanes: Column | str, text: Column | str, new_text: Column | str
) -> Column:
    """Update the fingerprint of `text` to that of `new_text`, hashing only changed paragraphs."""

    def null_if_equal(paragraph: Column, other: Column) -> Column:
        return F.when(~paragraph.eqNullSafe(other), paragraph)

    old = split_paragraphs(text)
    new = split_paragraphs(new_text)
    removed = F.zip_with(old, new, null_if_equal)
    added = F.zip_with(new, old, null_if_equal)
    return add_paragraphs(delete(lanes, removed), added)


def estimate_similarity(left_lanes: Column, right_lanes: Column) -> Column:
    """Estimate the fraction of paragraphs two fingerprints share (Dice coefficient, 0 to 1).

    Returns 1 for equal fingerprints, and otherwise an estimate with a standard error below 0.13.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(
            _decode_sign_lanes(left), _decode_sign_lanes(right), lambda a, b: a * b
        )
        return F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)

    dice = F.try_divide(
        2 * dot(left_lanes, right_lanes),
        dot(left_lanes, left_lanes) + dot(right_lanes, right_lanes),
    )
    return F.when(left_lanes == right_lanes, 1.0).otherwise(
        F.greatest(dice, F.lit(0.0))
    )


def to_hex(lanes: Column | str) -> Column:
    """Format the fingerprint as 384 lower-case hex digits."""

    def format_lane(value: Column, lane: Column) -> Column:
        return F.lpad(
            F.hex(value),
            _select_by_lane_type(lane, _UNIFORM_BITS // 4, _SIGN_BITS // 4),
            "0",
        )

    return F.lower(F.array_join(F.transform(lanes, format_lane), ""))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any column of that name."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def compare_edits(edits: DataFrame) -> DataFrame:
    """Add or replace `edited_fingerprint` and its similarity to the original, `near_edited`.

    `edits` has the columns of `with_fingerprints` plus `edited_text`. Null text is treated as empty.
    """
    edited = edits.withColumn(
        "edited_fingerprint", update_fingerprint("fingerprint", "text", "edited_text")
    )
    similarity = estimate_similarity(F.col("fingerprint"), F.col("edited_fingerprint"))
    return edited.withColumn("near_edited", similarity)


def total(lanes: Column) -> Column:
    """Aggregate a group's fingerprints into one, regardless of how paragraphs are split across rows."""
    sums = (
        F.zeroifnull(F.sum(lanes[lane].cast("decimal(20,0)"))) for lane in range(LANES)
    )
    return _wrap_lanes(
        F.array(*((value % 2**_UNIFORM_BITS).cast("long") for value in sums))
    )


def _accumulate_hashes(
    lanes: Column | str, paragraphs: Column | str, multiplier: int
) -> Column:
    def add_vector(sums: Column, digest: Column) -> Column:
        def add_lane(value: Column, lane: Column) -> Column:
            bits = F.xxhash64(lane, digest)
            uniform = bits.bitwiseAND(2**_UNIFORM_BITS - 1)
            sign = bits.bitwiseAND(2) - 1
            return value + multiplier * _select_by_lane_type(lane, uniform, sign)

        return F.transform(sums, add_lane)

    non_null = F.coalesce(F.array_compact(paragraphs), F.array().cast("array<string>"))
    digests = F.transform(non_null, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    # A text has fewer than 2 ** 30 paragraphs, so the sums cannot overflow before the final modulo.
    return F.aggregate(
        digests, _to_column(lanes).cast("array<long>"), add_vector, _wrap_lanes
    )


def _wrap_lanes(sums: Column) -> Column:
    def mask_lane(value: Column, lane: Column) -> Column:
        return value.bitwiseAND(
            _select_by_lane_type(lane, 2**_UNIFORM_BITS - 1, 2**_SIGN_BITS - 1)
        )

    return F.transform(sums, mask_lane)


def _decode_sign_lanes(lanes: Column) -> Column:
    sign_bit = 2 ** (_SIGN_BITS - 1)
    sign_lanes = F.slice(lanes, UNIFORM_LANES + 1, SIGN_LANES)
    return F.transform(sign_lanes, lambda value: value.bitwiseXOR(sign_bit) - sign_bit)


def _select_by_lane_type(
    lane: Column, uniform: Column | int, sign: Column | int
) -> Column:
    return F.when(lane < UNIFORM_LANES, uniform).otherwise(sign)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
