"""Mix sources to target weights with weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight, from a
hash of its own content, so that good documents tend to come first and reruns agree.  A source whose
target is larger than itself is taken whole as often as it fits; for the rest,
its documents are taken in key order until their words reach the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.llm.common import free_name, saved, small_side
from tarn.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that are rare in prose.
SYMBOL = "[#*$%&|<>]"
#: Source weights by the order of the sources' names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MAX_REPEATS = 3
#: Ranges that are summed before any document is sorted: so many while the key grows e-fold, whatever the weights.
RANGES = 1024


def word_count(text: str | Column) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_weight(text: Column, size: Column) -> Column:
    """A weight from 0.01 to 1: less for odd word lengths, many symbols and repeated lines.

    ``size`` is the number of words.  Null and blank texts have a weight too, but no words to take.
    """
    words = F.greatest(size, F.lit(1))
    lines = F.split(text, "\n")
    shape = F.when(((F.length(text) - size + 1) / words).between(3, 10), 1.0).otherwise(0.25)
    symbols = 1 / (1 + 10 * F.regexp_count(text, F.lit(SYMBOL)) / words)
    fresh = F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))
    return F.greatest(F.coalesce(shape * symbols * fresh, F.lit(0.01)), F.lit(0.01))


def draw(weight: Column, *content: str | Column) -> Column:
    """A key below 0, the highest first: the logarithm of a uniform number from the hash of ``content``, over ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*content), 12) + 0.5) / float(1 << 52)
    return F.log(uniform) / weight


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Sources share the total by weight.  A share above ``max_repeats`` times
    the source stops there, and the others take the excess by weight.  Sorted
    by size over weight, the stopped sources come first, so running sums find
    the level of the others without repetition.  All sources are sorted in one
    task, one short row each; documents never are.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)).cast("int") + 1)
    ranked = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    ratio = F.col("limit") / F.col("weight")
    before = Window.orderBy(ratio, "weight", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    stopped, used = F.coalesce(F.sum("limit").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(every) - stopped) / (F.sum("weight").over(every) - used)
    ranked = ranked.withColumn("level", level).withColumn("fits", F.col("level") <= ratio)
    shared = F.max(F.when(F.col("fits"), F.col("level"))).over(every)
    target = F.when(F.col("source_size") == 0, 0.0).otherwise(F.least(F.col("limit").cast("double"), shared * F.col("weight")))
    return ranked.withColumn("target", target).select("source", "source_size", "target")


def cut_keys(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole passes and, for the partial pass, the highest key left out for each source.

    ``docs`` holds ``(source, size, key)``.  Sizes are first summed over ranges
    of the key; only documents of the range in which the target falls are
    sorted.  Returns ``(source, source_size, target, passes, cut)``.
    """
    within = F.col("docs.source").eqNullSafe(F.col("t.source"))
    targets = targets.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
    targets = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    targets = small_side(saved(targets, "mix_targets"))
    docs = docs.where("size > 0").withColumn("range", F.floor(F.log(-F.col("key")) * RANGES))

    sums = docs.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("range")))
    edge = sums.alias("docs").join(targets.alias("t"), within).where("upto > rest and upto - size <= rest and rest > 0")
    edge = small_side(saved(edge.select("docs.source", "range", "rest", (F.col("upto") - F.col("size")).alias("before")), "mix_edges"))

    near = docs.alias("docs").join(edge.alias("t"), within & (F.col("docs.range") == F.col("t.range")))
    near = near.select("docs.source", "size", "key", "before", "rest", (-F.exp((F.col("docs.range") + 1) / RANGES)).alias("end"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy(F.desc("key")))
    # a document stays out if leaving it out brings the sum nearer to the target
    near = near.withColumn("upto", upto).groupBy("source").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 > F.col("rest"), F.col("key"))).alias("out"), F.first("end").alias("end")
    )
    last = near.select(F.col("source").alias("cut_source"), F.coalesce("out", "end").alias("cut"))
    joined = targets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return joined.select("source", "source_size", "target", "passes", F.coalesce("cut", F.lit(0.0)).alias("cut"))


def mixed(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` repeated or left out so that the sources reach their targets; columns stay.

    Documents without a word have nothing to add and are left out.
    """
    size, key, plan_source, plan = (free_name(docs, f"mix_{stem}") for stem in ("size", "key", "source", "plan"))
    text = F.col(text_col)
    keyed = docs.withColumn(size, word_count(text))
    keyed = keyed.withColumn(key, draw(document_weight(text, F.col(size)), "doc_id", text))
    plans = mix_plan(saved(keyed.select("source", F.col(size).alias("size"), F.col(key).alias("key")), "mix"))
    plans = small_side(plans).select(F.col("source").alias(plan_source), F.struct("passes", "cut").alias(plan))
    joined = keyed.join(plans, F.col("source").eqNullSafe(F.col(plan_source)))
    taken = F.when(F.col(size) > 0, F.col(plan)["passes"] + (F.col(key) > F.col(plan)["cut"]).cast("int")).otherwise(0)
    return joined.withColumn(plan, F.explode(F.array_repeat(F.lit(1), taken.cast("int")))).select(*docs.columns)


def mix_plan(keyed: DataFrame) -> DataFrame:
    """Passes and cut of every source for a saved table ``(source, size, key)``."""
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    return saved(cut_keys(keyed, source_targets(sizes)), "mix_plan")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that the mix takes, with its source's size and target.

    Null and empty texts have size 0 and are never taken in part.  Rows that
    agree in id and text share a key and are taken together.  Null sources
    form one source, the last.
    """
    docs = read_table(spark, sf_dir, "documents").withColumn("size", word_count("text"))
    key = draw(document_weight(F.col("text"), F.col("size")), "doc_id", "text")
    keyed = saved(docs.select("doc_id", "source", "size", key.alias("key")), "mix")
    plan = small_side(mix_plan(keyed).withColumnRenamed("source", "mix_source"))
    taken = F.col("size") * (F.col("passes") + (F.col("key") > F.col("cut")).cast("long"))
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source"
    )
