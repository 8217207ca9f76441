"""Near-duplicate embeddings with an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of codes is a cell
of a grid.  A vector visits cells from the nearest outwards until the expected
share of its near neighbours lies in visited cells, and is compared there with
the vectors at home in them.  Only pairs whose cosine passes become links.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.common import components, join_labels, saved, small_side, whole_groups
from tarn.session import read_table

MIN_COSINE = 0.98
#: Vectors from which codebooks and the search radius are fitted: this many, or :data:`PER_CODE` for each code if that is more.
SAMPLE, PER_CODE = 10_000, 4
#: Share of the near neighbours that the search should reach.
TARGET_RECALL = 0.9999
#: Vectors per cell to aim at; the codebooks of both halves grow with the square root of the table.
PER_CELL = 50
#: Distances between vectors and codes that are held at once.
DISTANCES = 5_000_000
#: Visitors of a cell, and vectors at home in it, that a task compares at once; larger cells are split into pairs of blocks.
BLOCK = 20_000


def slices(vectors: np.ndarray, codes: int) -> Iterator[np.ndarray]:
    """Parts of ``vectors`` whose distances to all codes fit in memory."""
    step = max(1, DISTANCES // codes)
    return (vectors[low : low + step] for low in range(0, len(vectors), step))


class MultiIndex:
    """Codebooks for both halves of unit vectors and the radius of the search."""

    def __init__(self, sample: np.ndarray, codes: int, min_cosine: float, target_recall: float) -> None:
        self.half = sample.shape[1] // 2
        random = np.random.default_rng(0)
        self.books = [self._cluster(part, min(codes, len(sample)), random) for part in self._halves(sample)]
        # neighbours in random directions, just near enough to count
        other = random.normal(size=sample.shape)
        other -= (other * sample).sum(1, keepdims=True) * sample
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
        near = min_cosine * sample + np.sqrt(1 - min_cosine**2) * other
        reached = []
        for part, near_part in zip(slices(sample, codes), slices(near, codes)):
            (home_a, cost_a), (home_b, cost_b) = self.borders(part), self.borders(near_part)
            every = np.arange(len(part))
            forth = cost_a[0][every, home_b[0]] + cost_a[1][every, home_b[1]]
            back = cost_b[0][every, home_a[0]] + cost_b[1][every, home_a[1]]
            reached.append(np.minimum(forth, back))
        self.radius = float(np.quantile(np.concatenate(reached), target_recall)) + 1e-4

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    @staticmethod
    def _cluster(part: np.ndarray, codes: int, random: np.random.Generator) -> np.ndarray:
        book = part[random.choice(len(part), codes, replace=False)].copy()
        for _ in range(10):
            nearest = np.concatenate([((book**2).sum(1) - 2 * some @ book.T).argmin(1) for some in slices(part, codes)])
            sums = np.zeros_like(book)
            np.add.at(sums, nearest, part)
            counts = np.bincount(nearest, minlength=codes)
            book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        return book

    def borders(self, vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each half: the nearest code, and the squared distance to the border of every other code's area."""
        homes, costs = [], []
        for part, book in zip(self._halves(vectors), self.books):
            norms = (book**2).sum(1)
            distance = norms - 2 * part @ book.T
            home = distance.argmin(1)
            beyond = distance - distance[np.arange(len(part)), home][:, None]
            used, place = np.unique(home, return_inverse=True)
            gap = np.sqrt(np.maximum(norms[used, None] + norms - 2 * book[used] @ book.T, 0))
            gap[gap < 1e-6] = 1.0  # the code itself and its copies
            homes.append(home)
            costs.append((beyond / (2 * gap[place])) ** 2)
        return homes, costs

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """Visited cells of each vector, its home first.

        Both halves' codes are sorted by cost, and a heap walks the grid of
        sums from the smallest on until the radius.
        """
        size = len(self.books[1])
        found = []
        for first, second in (pair for part in slices(vectors, size) for pair in zip(*self.borders(part)[1])):
            rows, columns = (np.flatnonzero(c <= self.radius) for c in (first, second))
            rows, columns = rows[np.argsort(first[rows])].tolist(), columns[np.argsort(second[columns])].tolist()
            heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], []
            while heap:
                cost, i, j = heapq.heappop(heap)
                if cost > self.radius:
                    break
                seen.append(rows[i] * size + columns[j])
                if j + 1 < len(columns):
                    heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(rows):
                    heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
            found.append(seen)
        return found


def unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length in double precision from a list column of equal lengths."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def link_cell(cell: dict[str, np.ndarray], vectors: np.ndarray, seen: list[list[int]], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the vectors marked as visitors of a cell and those marked as residents, which are at home in it.

    Returns for each row the copies linked to it and the first row of its
    connected set.  A pair that also meets in the visitor's home cell is
    counted there for the vector at home here.
    """
    counts, labels = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    at_home = np.flatnonzero(cell["resident"])
    homes, home_of = np.unique(cell["home"], return_inverse=True)
    place = {int(h): i for i, h in enumerate(homes)}
    meets_there = np.zeros((len(at_home), len(homes)), bool)
    for i, row in enumerate(at_home):
        for other in seen[row]:
            if other in place:
                meets_there[i, place[other]] = True
    visitors = np.flatnonzero(cell["visitor"])
    step = max(1, 4_000_000 // max(1, len(at_home)))
    for low in range(0, len(visitors), step):
        near = vectors[visitors[low : low + step]] @ vectors[at_home].T >= min_cosine
        q, d = np.nonzero(near)
        q = visitors[q + low]
        other = at_home[d] != q
        q, d = q[other], d[other]
        np.add.at(counts, q, cell["copies"][at_home[d]])
        once = ~meets_there[d, home_of[q]]
        np.add.at(counts, at_home[d[once]], cell["copies"][q[once]])
        labels = join_labels(labels, q, at_home[d])
    return counts, labels


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, target_recall: float = TARGET_RECALL) -> DataFrame:
    """Links between distinct vectors of the same group.

    ``vectors`` is a saved table ``(node, part, embedding, copies)`` of valid
    vectors; ``part`` names the group and the length.  Returns ``(node, root,
    n)`` rows: ``n`` linked copies found in one cell, and a node that is
    connected there.
    """
    spark = vectors.sparkSession
    lengths = [r[0] for r in vectors.select(F.size("embedding")).distinct().collect()]
    found = None
    for length in lengths:
        own = vectors.where(F.size("embedding") == length)
        codes = int(max(2, (own.count() / PER_CELL) ** 0.5))
        sample = own.orderBy("node").limit(max(SAMPLE, PER_CODE * codes)).select("embedding").toArrow()["embedding"]
        index = MultiIndex(unit(sample), codes, min_cosine, target_recall)
        links = _links(own, spark.sparkContext.broadcast(index), min_cosine)
        found = links if found is None else found.union(links)
    return found if found is not None else vectors.select("node", F.col("node").alias("root"), F.col("copies").alias("n")).limit(0)


def _links(vectors: DataFrame, index, min_cosine: float) -> DataFrame:
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.value.cells(unit(batch["embedding"]))
                yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    schema = "node long, part string, embedding array<float>, copies long, cells array<long>"
    placed = saved(vectors.select("node", "part", F.col("embedding").cast("array<float>"), "copies").mapInArrow(visit, schema), "vector_cells")
    large = placed.select("part", F.explode("cells").alias("cell")).groupBy("part", "cell").count().where(F.col("count") > BLOCK)
    large = small_side(saved(large.select("part", "cell", F.ceil(F.col("count") / BLOCK).alias("blocks")), "vector_cells_large"))
    visits = placed.withColumn("home", F.element_at("cells", 1)).withColumn("cell", F.explode("cells")).join(large, ["part", "cell"], "left")
    visits = visits.withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    # each block of visitors meets each block of residents in a task of its own
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_visitor = F.transform(every, lambda i: F.struct(F.col("own").alias("visitors"), i.alias("residents")))
    as_resident = F.transform(every, lambda i: F.struct(i.alias("visitors"), F.col("own").alias("residents")))
    at_home = F.col("cell") == F.col("home")
    visits = visits.withColumn("pair", F.explode(F.when(at_home, F.array_union(as_visitor, as_resident)).otherwise(as_visitor)))
    visits = visits.select(
        F.xxhash64("part", "cell", "pair").alias("key"), "node", "embedding", "copies", "home", "cells",
        (F.col("pair.visitors") == F.col("own")).alias("visitor"), (at_home & (F.col("pair.residents") == F.col("own"))).alias("resident"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 20_000):
            vectors, keys = unit(table["embedding"]), table["key"].to_numpy()
            columns = {c: table[c].to_numpy() for c in ("node", "copies", "home", "visitor", "resident")}
            seen = table["cells"].to_pylist()
            cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            parts = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high - low > 1 and columns["resident"][low:high].any():
                    cell = {c: v[low:high] for c, v in columns.items()}
                    counts, labels = link_cell(cell, vectors[low:high], seen[low:high], min_cosine)
                    linked = counts > 0
                    linked |= labels != np.arange(high - low)
                    parts.append((cell["node"][linked], cell["node"][labels[linked]], counts[linked]))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["node", "root", "n"])

    return visits.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "node long, root long, n long")


def vector_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of 0.98 or more.

    Vectors that are null, empty or zero, hold a null or non-finite component,
    or have no label link with nothing.  Vectors of different length never
    link.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(valid, F.xxhash64("label", "embedding")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("label").cast("string").alias("part"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("low"),
    )
    distinct = saved(distinct, "vectors")
    found = saved(near_vectors(distinct.drop("low")), "vector_links")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = distinct.select("node", "low", "copies").join(counts, "node", "left").join(roots, "node", "left")
    groups = groups.withColumn("root", F.coalesce("root", "node"))
    lowest = groups.groupBy("root").agg(F.min("low").alias("component"))
    groups = groups.join(lowest, "root").select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), "component")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return rows.select("vec_id", "node").join(groups, "node", "left").select(
        "vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
