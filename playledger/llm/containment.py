"""Exact set containment join between token sets and templates, with a containment threshold.

Uses the filters from PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Tokens are globally ordered by ascending frequency. Two sets that share n tokens
must share at least one outside the last n - 1 of either set, so only those prefixes are joined,
which keeps the most frequent tokens out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.tables import literal_table

# Templates are broadcast, so their total token count is capped.
MAX_TEMPLATE_TOKENS = 200_000


def min_required_overlap(size: int, threshold: float) -> int:
    """Return the minimum number of tokens a set must share with a template of `size` tokens."""
    return max(1, math.ceil(round(size * threshold, 9)))


def containment_join(
    sets: DataFrame, templates: Sequence[Set[int]], threshold: float
) -> DataFrame:
    """Join each row of `sets` to every template for which its containment is at least `threshold`.

    Containment is the fraction of the template's tokens found in the row. The `tokens` column must
    hold distinct token ids that each appear in some template; other tokens cannot affect the
    result. It is replaced by the `template` index, the `containment` and the `shared` tokens,
    renumbered by ascending frequency. `sets` is read twice.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates hold more than {MAX_TEMPLATE_TOKENS} tokens")
    spark = sets.sparkSession
    rank_by_token = _rank_tokens_by_frequency(
        sets, max(set().union(*templates), default=0) + 1
    )
    template_ranks = [
        sorted(rank_by_token[token] for token in template) for template in templates
    ]
    rows = [
        (i, ranks, min_required_overlap(len(ranks), threshold))
        for i, ranks in enumerate(template_ranks)
    ]
    templates_df = literal_table(
        spark, rows, "template int, wanted array<int>, needed int"
    )
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index_df = templates_df.select(
        "template", "needed", F.explode(prefix).alias("rank")
    )

    min_overlap = min((overlap for *_, overlap in rows), default=1)
    ranks = F.expr(f"array({', '.join(map(str, rank_by_token))})")
    passthrough_cols = [name for name in sets.columns if name != "tokens"]
    # Length filter: a set smaller than the lowest required overlap cannot match any template.
    ranked_sets_df = sets.filter(F.size("tokens") >= min_overlap).select(
        F.struct(*passthrough_cols).alias("row"),
        F.sort_array(F.transform("tokens", lambda token: ranks[token])).alias("held"),
    )
    prefix = F.slice("held", 1, F.size("held") - min_overlap + 1)
    probes_df = ranked_sets_df.select("*", F.posexplode(prefix).alias("place", "rank"))
    # Positional filter: enough tokens must remain in the set from the first shared token onward.
    candidates_df = probes_df.join(F.broadcast(prefix_index_df), "rank").filter(
        F.size("held") - F.col("place") >= F.col("needed")
    )
    # A pair appears once per shared prefix token; deduplicate by keeping only the lowest rank.
    return (
        candidates_df.join(F.broadcast(templates_df.drop("needed")), "template")
        .withColumn("shared", F.array_intersect("held", "wanted"))
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("rank"))
        )
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .select("row.*", "template", "containment", "shared")
    )


def _rank_tokens_by_frequency(sets: DataFrame, vocab_size: int) -> list[int]:
    """Return each token's rank by the number of sets that contain it, rarest first."""
    counts_df = sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    frequency = dict(counts_df.collect())
    sorted_tokens = sorted(range(vocab_size), key=lambda token: frequency.get(token, 0))
    return sorted(range(vocab_size), key=sorted_tokens.__getitem__)
