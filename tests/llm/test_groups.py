"""SimHash and embedding groups against all pairs, and shares of shards and sources."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarn.llm import embeddings, resharding, simhash
from tarn.llm.common import components
from tarn.llm.embeddings import vector_near_duplicates
from tarn.llm.mixing import document_mix, mixed
from tarn.llm.resharding import cheapest_transfers, document_shards, rewrite_affected


def groups(nodes, links):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components(spark):
    source = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(source.randrange(400, 600), source.randrange(400, 600)) for _ in range(120)]
    links += [(7, n) for n in range(900, 990)] + [(5, 5)]
    want = {n: r for n, r in groups({n for pair in links for n in pair}, links).items() if n != r}
    got = components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert {r.node: r.root for r in got} == want and len(got) == len(want)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_codes_match_all_pairs(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    seeds = random_.integers(0, 2**63, 12)
    codes = {int(s) ^ sum(1 << int(b) for b in random_.integers(0, 63, random_.integers(0, 5))) for s in seeds for _ in range(40)} | {0}
    links = [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3]
    monkeypatch.setattr(simhash, "BLOCK", 15)  # large files are compared block by block
    rows = spark.createDataFrame([(n, c) for n, c in enumerate(sorted(codes))], "doc_id long, code long")
    want = groups(codes, links)
    low = {c: n for n, c in enumerate(sorted(codes))}
    got = {r.code: r.component_id for r in simhash.near_groups(rows).collect()}
    assert got == {c: low[want[c]] for c in codes}


def test_document_groups(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet").collect()
    fingerprints = Counter((r.doc_id, f"{plain_fingerprint(r.text):016x}") for r in docs)
    rows = simhash.document_near_groups(spark, sf_odd).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in rows) == fingerprints
    codes = {int(f, 16) for _, f in fingerprints}
    want = groups(codes, [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3])
    low = defaultdict(list)
    for doc, f in fingerprints:
        if doc is not None:
            low[want[int(f, 16)]].append(doc)
    assert all(r.component_id == min(low[want[int(r.fingerprint, 16)]], default=None) for r in rows)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text), (2, text.upper()), (2, text.upper()), (None, text), (4, "other words are here now"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, code int")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {2: 1, 4: 1, None: 1}


def test_embeddings_match_all_pairs(spark, sf_odd, tmp_dir):
    table = spark.read.parquet(f"{sf_odd}/embeddings.parquet")
    near = table.where("embedding is not null").withColumn("embedding", F.transform("embedding", lambda x, i: x + F.sin(i * 7 + F.col("vec_id")) * 0.015))
    odd = spark.createDataFrame(
        [(9001, [0.0] * 64, 1), (9002, [float("nan")] * 64, 1), (9003, [1.0, 2.0], 1), (9004, [2.0, 4.0], 1), (9005, None, 1), (9006, [], 1), (9007, [None], 1)],
        table.schema,
    )
    table.union(near.withColumn("vec_id", F.col("vec_id") + 5000)).union(odd).write.parquet(f"{tmp_dir}/embeddings.parquet")
    rows = spark.read.parquet(f"{tmp_dir}/embeddings.parquet").collect()
    unit = {}
    for n, r in enumerate(rows):
        if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding):
            unit[n] = np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float))
    links = [
        (a, b) for a in unit for b in unit
        if a < b and rows[a].label == rows[b].label and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98
    ]
    degree, root = Counter(n for pair in links for n in pair), groups(range(len(rows)), links)
    low = defaultdict(list)
    for n, r in enumerate(rows):
        low[root[n]].append(r.vec_id)
    want = Counter((r.vec_id, degree[n], min(low[root[n]]), r.vec_id == min(low[root[n]])) for n, r in enumerate(rows))
    assert len(links) > 100 and Counter(map(tuple, vector_near_duplicates(spark, tmp_dir).collect())) == want


def test_no_task_compares_more_than_two_blocks(spark, monkeypatch, tmp_dir):
    random_ = np.random.default_rng(5)
    near = random_.normal(size=16) + random_.normal(size=(600, 16)) * 0.1
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    near = near.astype(np.float32)
    rows = [(n, v.tolist(), 1) for n, v in enumerate(near)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    want = sorted(map(tuple, vector_near_duplicates(spark, tmp_dir).collect()))
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    compare = embeddings.link_cell

    def small_only(cell, vectors, *rest):
        assert len(vectors) <= 200, "blocks of about 50 visitors and 50 residents"
        return compare(cell, vectors, *rest)

    monkeypatch.setattr(embeddings, "link_cell", small_only)
    assert sum(n for _, n, *_ in want) > 300_000
    assert sorted(map(tuple, vector_near_duplicates(spark, tmp_dir).collect())) == want


def test_mix_reaches_targets(spark, sf_odd):
    rows = document_mix(spark, sf_odd).collect()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) and r.target <= 3 * r.source_size + 1e-6
    sources = {r.source: r for r in rows}
    assert abs(sum(r.target for r in sources.values()) - sum(r.source_size for r in sources.values())) < 1e-3
    assert all(abs(taken[s] - r.target) <= largest[s] for s, r in sources.items())
    free = [r.target / (5, 2, 1)[i % 3] for i, (_, r) in enumerate(sorted(sources.items(), key=lambda s: (s[0] is None, s[0]))) if r.target < 3 * r.source_size - 1e-6]
    assert max(free) - min(free) < 1e-6
    assert sorted(map(tuple, document_mix(spark, sf_odd).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_mixed_rows_keep_columns(spark, sf_odd):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet").withColumn("passes", F.lit(1)).withColumn("cut", F.lit(2))
    words = sum(r.taken for r in document_mix(spark, sf_odd).collect())
    out = mixed(docs)
    assert out.columns == docs.columns and sum(len((r.text or "").encode().split()) for r in out.collect()) == words


def test_transfers_are_cheapest():
    assert cheapest_transfers([10, 0, 2], [4, 4, 4]) == {(0, 0): 4, (0, 1): 4, (0, 2): 2, (2, 2): 2}
    price = [[0, 1, 5], [1, 0, 1], [5, 1, 0]]
    flow = cheapest_transfers([9, 3, 0], [4, 4, 4], lambda i, j: price[i][j])
    assert sum(price[i][j] * n for (i, j), n in flow.items()) == 12  # 4 to the middle, 3 on from there, 1 all the way
    with pytest.raises(ValueError):
        cheapest_transfers([5], [4])


def test_changed_shards_are_written_with_their_texts(spark, sf_odd, monkeypatch, tmp_dir):
    folders, changed = [], []

    def noted(docs, shards, key, folder, shard):
        folders.append((folder, key, shard))
        changed.extend(rewrite_affected(docs, shards, key, folder, shard))
        return changed

    monkeypatch.setattr(resharding, "rewrite_affected", noted)
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet").withColumn("shard", F.lit("x")).withColumn("Place", F.lit(3)).withColumn("slot", F.lit(None).cast("int"))
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    rows = document_shards(spark, tmp_dir).collect()
    (folder, key, shard), = folders
    written = spark.read.parquet(folder)
    want = Counter((r.shard, r.doc_id, r.text_crc32) for r in rows if r.shard in changed)
    assert changed and Counter((r[shard], r.doc_id, zlib.crc32((r.text or "").encode())) for r in written.collect()) == want
    assert set(docs.columns) <= set(written.columns) and key == "Place_".lower() and shard == "shard_"
    if len(changed) == 16:
        assert Counter(map(tuple, written.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))


@pytest.mark.parametrize("copies", [0, 40, 4000])
def test_equal_texts_share_a_shard_unless_they_exceed_it(spark, sf_odd, tmp_dir, copies):
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet")
    hot = spark.range(copies).select(F.col("id").alias("doc_id"), F.repeat(F.lit("same words "), 50).alias("text"))
    docs.unionByName(hot, allowMissingColumns=True).write.parquet(f"{tmp_dir}/documents.parquet")
    texts, sizes = defaultdict(set), Counter()
    for r in document_shards(spark, tmp_dir).collect():
        texts[r.size, r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
    spread = [shards for shards in texts.values() if len(shards) > 1]
    assert len(spread) == (copies * 551 > sum(sizes.values()) / 16)
    assert max(sizes.values()) - min(sizes.values()) < sum(sizes.values()) / 16 / 8  # the largest group that a flow moves


def test_no_documents(spark, sf_odd, tmp_dir):
    spark.read.parquet(f"{sf_odd}/documents.parquet").where("false").write.parquet(f"{tmp_dir}/documents.parquet")
    assert document_shards(spark, tmp_dir).count() == document_mix(spark, tmp_dir).count() == 0


def test_mix_with_blank_texts(spark, tmp_dir):
    rows = [(1, "one two three", "a"), (2, "", "a"), (3, " \n ", "b"), (4, None, "b"), (5, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: (r.size, r.source_size, r.taken) for r in document_mix(spark, tmp_dir).collect()}
    assert got[2] == (0, 3, 0) and got[3] == got[4] == (0, 0, 0) and got[1][:2] == (3, 3) and got[5][:2] == (1, 1)
    assert {r.doc_id for r in mixed(docs).collect()} <= {1, 5}


def test_shards(spark, sf_odd, tmp_dir):
    rows = document_shards(spark, sf_odd).collect()
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet").collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in docs)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    plan = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 2, 2)], "id long, old_shard int, shard int")
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, text string")
    assert rewrite_affected(texts, plan, "id", f"{tmp_dir}/shards") == [0, 1]
    assert sorted((r.id, r.shard) for r in spark.read.parquet(f"{tmp_dir}/shards").collect()) == [(1, 0), (2, 1)]


def test_index_with_many_codes_keeps_recall():
    random = np.random.default_rng(3)
    vectors = random.normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = random.normal(size=vectors.shape)
    near = vectors + 0.17 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    index = embeddings.MultiIndex(vectors[:4000], 1000, 0.98, 0.9999)
    assert [len(book) for book in index.books] == [1000, 1000]
    ours, theirs = index.cells(vectors[4000:]), index.cells(near[4000:])
    cosines = (vectors * near).sum(1)[4000:]
    # a pair is compared if either of both vectors visits the other's home
    met = [b[0] in a or a[0] in b for a, b, cosine in zip(ours, theirs, cosines) if cosine >= 0.98]
    assert len(met) > 1900 and sum(met) / len(met) >= 0.99
