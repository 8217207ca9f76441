"""Influence in a weighted graph: the share of a walk that follows links by weight and sometimes starts anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.session import new_work_dir, saved, unique_name


def influence(links: DataFrame, follow: float = 0.85, accuracy: float = 0.0005) -> DataFrame:
    """The ``influence`` of each node of undirected links ``(a, b, weight)``, each pair once, with its number of ``links``.

    Influences add up to 1 and lie within the relative ``accuracy`` of the
    exact solution.  The walk starts from the nodes' shares of all weight,
    which is the solution if it never started anew, and each node's ``level``
    is its influence in terms of that share.  A step takes the average level
    of the linked nodes, by weight, so what all further steps could change is
    at most the largest last change times ``follow / (1 - follow)``.

    Chebyshev's method makes each step go beyond that average by a known
    factor; a third of the steps then do, also where a few nodes are linked to
    each other only.  The links are stored in buckets, so that no step moves
    them between tasks.
    """
    spark = links.sparkSession
    both = links.union(links.select("b", "a", "weight"))
    strength = saved(both.groupBy("a").agg(F.sum("weight").alias("strength"), F.count("*").alias("links")), "influence_nodes")
    n, total = strength.agg(F.count("*"), F.coalesce(F.sum("strength"), F.lit(1))).first()
    steps, buckets = unique_name("influence_steps"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = both.join(strength, "a").select("a", "b", (follow * F.col("weight") / F.col("strength")).alias("share"))
    shares.repartition(buckets, "b").write.bucketBy(buckets, "b").option("path", new_work_dir(spark, "influence_steps")).saveAsTable(steps)

    anew = (1 - follow) * total / (F.col("strength") * max(n, 1))
    levels = strength.select(F.col("a").alias("node"), anew.alias("anew"), *(F.lit(1.0).alias(c) for c in ("level", "before", "average")))
    beyond = 1.0
    while n:
        pulled = spark.table(steps).join(levels.hint("shuffle_hash"), F.col("b") == F.col("node"))
        pulled = pulled.groupBy(F.col("a").alias("node")).agg(F.sum(F.col("share") * F.col("level")).alias("pulled"))
        average = F.col("pulled") + F.col("anew")
        further = F.col("before") + beyond * (average - F.col("before"))
        levels = saved(
            levels.join(pulled, "node").select("node", "anew", further.alias("level"), F.col("level").alias("before"), average.alias("average")),
            "influence",
        )
        change, least = levels.agg(F.max(F.abs(F.col("average") - F.col("before"))), F.min("average")).first()
        if change * follow / (1 - follow) <= accuracy * least:
            break
        beyond = 1 / (1 - follow**2 * beyond / (2 if beyond == 1 else 4))
    spark.sql(f"DROP TABLE {steps}")
    share = F.col("average") * F.col("strength") / total
    return levels.join(strength, F.col("node") == F.col("a")).select("node", "links", share.alias("influence"))
