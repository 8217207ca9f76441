"""Link records of two lists that share no key, by fields that may be missing or misspelt.

Records are compared only if they agree in some combination of fields.  How
much a field tells is learnt from the lists themselves: expectation
maximisation over the patterns of agreement finds how often each field agrees
in true matches; how often it agrees by chance comes from random pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.session import saved

#: Levels of agreement of a field.
MISSING, DIFFERENT, SIMILAR, EQUAL = range(4)


def agreement(a: Column, b: Column) -> Column:
    """How far two texts agree; similar ones differ by one letter inserted, left out or replaced."""
    near = F.levenshtein(a, b, 1) >= 0
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, SIMILAR).otherwise(DIFFERENT)


def candidate_pairs(left: DataFrame, right: DataFrame, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Ids ``(left_id, right_id)`` of records that agree in all fields of at least one block.

    Every block should be rare enough to name few records: the pairs of a
    block grow with the square of its largest groups.
    """
    pairs = []
    for block in blocks:
        keys = [F.col(c) for c in block]
        known = reduce(lambda a, b: a & b, (k.isNotNull() for k in keys))
        pairs.append(left.where(known).select(F.col("id").alias("left_id"), *keys).join(right.where(known).select(F.col("id").alias("right_id"), *keys), list(block)))
    return reduce(DataFrame.union, (p.select("left_id", "right_id") for p in pairs)).distinct()


def random_pairs(left: DataFrame, right: DataFrame, each: int = 10) -> DataFrame:
    """About ``each`` random partners for every record: the two sides are dealt into equally many buckets by different hashes."""
    buckets = right.count() // each + 1
    deal = lambda df, side: df.select(F.col("id").alias(f"{side}_id"), F.pmod(F.xxhash64(F.lit(side), "id"), F.lit(buckets)).alias("bucket"))
    return deal(left, "left").join(deal(right, "right"), "bucket").select("left_id", "right_id")


def level_shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each field that isn't missing differs, is similar and is equal; no level counts as impossible."""
    hits = np.stack([patterns == level for level in (DIFFERENT, SIMILAR, EQUAL)], axis=2)
    seen = np.einsum("p,pfl->fl", weights, hits) + 0.1
    return seen / seen.sum(axis=1, keepdims=True)


def learn_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, float]:
    """Evidence ``weights[field, level]`` for a match, in natural logarithms, and that of being a candidate at all.

    ``patterns`` holds one row of levels per pattern, ``counts`` its number of
    pairs, and ``chance`` the :func:`level_shares` of random pairs.  A missing
    field tells nothing.
    """
    hits = np.stack([patterns == level for level in (DIFFERENT, SIMILAR, EQUAL)], axis=2)  # pattern, field, level
    match = np.tile([0.1, 0.1, 0.8], (patterns.shape[1], 1))
    share = 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.einsum("pfl,fl->p", hits, np.log(match / chance))
        is_match = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        before = share
        share = float(np.clip(is_match.sum() / counts.sum(), 1e-9, 1 - 1e-9))
        match = level_shares(patterns, is_match)
        if abs(share - before) < 1e-9:
            break
    weights = np.zeros((patterns.shape[1], 4))
    weights[:, DIFFERENT:] = np.log(match / chance)
    return weights, float(np.log(share / (1 - share)))


def match_records(
    left: DataFrame, right: DataFrame, fields: Sequence[str], blocks: Sequence[Sequence[str]], certainty: float = 0.9
) -> DataFrame:
    """Pairs ``(left_id, right_id, probability)`` of records that are the same with at least ``certainty``.

    Both lists hold a unique ``id`` and text ``fields``; empty text counts as
    missing.  A record is linked at most once, to its likeliest partner, and
    not at all if two partners are equally likely.  Only the counts of the
    patterns of agreement, at most four to the number of fields, reach the
    driver.
    """
    left, right = (df.select("id", *(F.nullif(F.trim(c), F.lit("")).alias(c) for c in fields)) for df in (left, right))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(left.select(F.col("id").alias("left_id"), F.struct(*fields).alias("l")), "left_id")
        pairs = pairs.join(right.select(F.col("id").alias("right_id"), F.struct(*fields).alias("r")), "right_id")
        return pairs.select("left_id", "right_id", F.array(*(agreement(F.col("l")[c], F.col("r")[c]) for c in fields)).alias("levels"))

    def patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.groupBy("levels").count().collect()
        return np.array([r["levels"] for r in rows]).reshape(-1, len(fields)), np.array([r["count"] for r in rows], float)

    pairs = saved(compared(candidate_pairs(left, right, blocks)), "match_pairs")
    seen, counts = patterns(pairs)
    if not len(seen):
        return pairs.select("left_id", "right_id", F.lit(0.0).alias("probability"))
    weights, base = learn_weights(seen, counts, level_shares(*patterns(compared(random_pairs(left, right)))))
    told = [F.get(F.array(*map(F.lit, row.tolist())), F.get("levels", F.lit(i))) for i, row in enumerate(weights)]
    scored = pairs.withColumn("score", reduce(lambda a, b: a + b, told, F.lit(base)))
    for side in ("left_id", "right_id"):  # a clear first place on both sides
        others = Window.partitionBy(side).orderBy(F.desc("score"))
        first = (F.row_number().over(others) == 1) & (F.coalesce(F.col("score") - F.lead("score").over(others), F.lit(1.0)) > 1e-9)
        scored = scored.withColumn(f"first_{side}", first)
    probability = 1 / (1 + F.exp(-F.col("score")))
    best = scored.where("first_left_id and first_right_id").select("left_id", "right_id", probability.alias("probability"))
    return best.where(F.col("probability") >= certainty)
