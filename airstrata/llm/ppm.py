"""Prediction by partial matching (PPM), with the byte-context trie stored as a DataFrame of nodes.

Implements method C from Moffat, "Implementing the PPM data compression scheme" (1990), with static counts.
A context seen ``total`` times with ``distinct`` different next symbols assigns a symbol the probability
``count / (total + distinct)``. The remaining mass is the escape probability of backing off to a context one
byte shorter, excluding the symbols already ruled out. The final fallback is uniform over the remaining symbols.

A ``gram`` is an n-gram of up to seven bytes encoded as an integer: a leading 1, then the bytes in base 256.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_ORDER = 6
ALPHABET_SIZE = 256

_EMPTY_NGRAM = 1
# Exclusive upper bound for the 65,793 n-grams of up to two bytes. A trie has at most two rows for each.
_SHORT_NGRAMS_END = 2 * ALPHABET_SIZE**2


def build_trie(counts_df: DataFrame, order: int) -> DataFrame:
    """Build the context trie from the corpus ``count`` of each ``gram`` of ``order + 1`` bytes.

    Edge rows have ``log_prob``, the log probability of the n-gram's last byte given the preceding bytes.
    Context rows have ``log_escape``, the exclusion-adjusted backoff weight added to the lower-order log
    probability of a symbol with no edge in that context. Logarithms are base 10.
    """
    edges_df = counts_df.select(F.inline(_suffixes(order)), "count").groupBy(
        "edge", "shorter"
    )
    context_window = Window.partitionBy("context")
    edges_df = (
        edges_df.agg(F.sum("count").alias("count"))
        .withColumn("context", F.shiftright("edge", 8))
        .withColumn("weight", F.sum(F.col("count") + 1).over(context_window))
    )
    # Any symbol seen after a context is also seen after its suffix, so only its own symbols need excluding.
    lower_order_df = edges_df.selectExpr(
        "edge AS shorter", "count AS count_below", "weight AS weight_below"
    )
    num_symbols = F.count("*")
    lower_order_weight = F.max("weight_below")
    exclusion_factor = F.coalesce(
        lower_order_weight / (lower_order_weight - F.sum("count_below")),
        ALPHABET_SIZE / F.greatest(ALPHABET_SIZE - num_symbols, F.lit(1)),
    )
    contexts_df = (
        edges_df.join(lower_order_df, "shorter", "left")
        .groupBy(F.col("context").alias("gram"))
        .agg(
            F.log10(num_symbols / F.max("weight") * exclusion_factor).alias(
                "log_escape"
            )
        )
    )
    predictions_df = edges_df.selectExpr(
        "edge AS gram", "log10(count / weight) AS log_prob", "count"
    )
    return predictions_df.unionByName(contexts_df, allowMissingColumns=True)


def predict(ngrams_df: DataFrame, trie_df: DataFrame, order: int) -> DataFrame:
    """Compute the ``log_prob`` of the last byte of each distinct ``gram`` of ``order + 1`` bytes.

    All n-grams back off to the same few short contexts, so those trie nodes are broadcast to avoid join skew.
    """

    def join_trie(steps_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        edges_df = nodes_df.filter("log_prob IS NOT NULL").selectExpr(
            "gram AS edge", "log_prob"
        )
        contexts_df = nodes_df.filter("log_escape IS NOT NULL").selectExpr(
            "gram AS context", "log_escape"
        )
        return steps_df.join(edges_df, "edge", "left").join(
            contexts_df, "context", "left"
        )

    suffixes_df = ngrams_df.select("gram", F.inline(_suffixes(order))).withColumn(
        "context", F.shiftright("edge", 8)
    )
    is_short = F.col("edge") < _SHORT_NGRAMS_END
    short_df = F.broadcast(trie_df.filter(F.col("gram") < _SHORT_NGRAMS_END))
    steps_df = join_trie(suffixes_df.filter(is_short), short_df).union(
        join_trie(suffixes_df.filter(~is_short), trie_df)
    )
    is_unmatched = F.col("log_prob").isNull()
    total_log_escape = F.zeroifnull(F.sum(F.when(is_unmatched, F.col("log_escape"))))
    longest_match = F.max_by("log_prob", F.when(~is_unmatched, F.col("edge")))
    log_prob = total_log_escape + F.coalesce(
        longest_match, F.lit(-math.log10(ALPHABET_SIZE))
    )
    return steps_df.groupBy("gram").agg(log_prob.alias("log_prob"))


def _suffixes(order: int) -> Column:
    """Return an array pairing each suffix of ``gram`` (``edge``) with the next shorter suffix (``shorter``)."""
    suffixes = [
        F.col("gram").bitwiseAND(256**size - 1) + _EMPTY_NGRAM * 256**size
        for size in range(order + 2)
    ]
    return F.array(
        *[
            F.struct(edge.alias("edge"), shorter.alias("shorter"))
            for shorter, edge in zip(suffixes, suffixes[1:])
        ]
    )
