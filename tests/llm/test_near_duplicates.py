"""Near-duplicate texts and vectors against brute force."""

import numpy as np
import pytest
import xxhash

from herdspark.llm import embedding_near_dedup, simhash
from herdspark.llm.components import connected_components


def smallest_reachable(keys, linked):
    """Component id per key by search over a full link matrix."""
    found = {}
    for i in range(len(keys)):
        if keys[i] in found:
            continue
        seen, todo = {i}, [i]
        while todo:
            for j in np.flatnonzero(linked[todo.pop()]).tolist():
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        found |= {keys[j]: min(keys[k] for k in seen) for j in seen}
    return found


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)] + [(300, 300), (301, 300)]
    rows = connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)},
                     **{i: 300 for i in range(301, 309)}}
    assert len(rows) == len(found)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(body):
    words = (body or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_texts(docs, rows):
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    expected = smallest_reachable([d for d, _ in rows], linked)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.fingerprint for r in found} == {d: f"{p:016x}" for (d, _), p in zip(rows, prints.tolist())}


def test_simhash_on_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    check_texts(docs, [tuple(r) for r in docs.collect()])


def test_simhash_on_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "One"), (5, "one"), (6, "one two"), (7, "Ünï cödé tëxt"),
            (8, "ünï cödé tëxt"), (9, base), (10, base.upper()), (11, base + " end"), (12, base.replace("word7 ", "")),
            (13, "a\x1fb c d"), (14, "long " * 50_000), (15, base)]
    check_texts(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_simhash_on_an_empty_table_and_odd_distance(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, bits string")
    assert simhash.near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(empty, max_distance=3)


def check_vectors(spark, vectors, **options):
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()],
                                  "vec_id long, embedding array<float>, n_links string")
    keys = [k for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)]
    width = {k: len(vectors[k]) for k in keys}
    padded = np.zeros((len(keys), max(width.values(), default=1)))
    for i, k in enumerate(keys):
        padded[i, :width[k]] = np.array(vectors[k], np.float32)
    padded /= np.linalg.norm(padded, axis=1, keepdims=True)
    linked = (padded @ padded.T >= 0.95) & np.equal.outer(*[[width[k] for k in keys]] * 2)
    np.fill_diagonal(linked, False)
    component = smallest_reachable(keys, linked)
    found = embedding_near_dedup.near_duplicates(frame, **options).collect()
    assert len(found) == len(vectors)
    for r in found:
        expected = component.get(r.vec_id, r.vec_id)
        links = int(linked[keys.index(r.vec_id)].sum()) if r.vec_id in component else 0
        assert (r.n_links, r.component_id, r.kept) == (links, expected, r.vec_id == expected), r.vec_id


@pytest.mark.parametrize("block_vectors", [40, 8192])
def test_vectors_of_all_kinds(spark, block_vectors):
    rng = np.random.default_rng(5)
    vectors = {}

    def add(rows):
        for row in rows:
            vectors[len(vectors)] = [float(x) for x in row]

    add(rng.normal(size=(150, 16)))
    centre = rng.normal(size=16)
    add(centre + rng.normal(size=(120, 16)) * 0.05)           # a dense group
    add(centre + rng.normal(size=(80, 16)) * 0.28)            # links near the threshold
    add(np.cumsum(rng.normal(size=(60, 16)) * 0.12, axis=0) + centre[::-1])  # a chain
    add(np.repeat(rng.normal(size=(1, 16)), 40, axis=0) * np.arange(1, 41)[:, None])  # one direction
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15,
           [1.0, 2.0], [1.0, 2.0], [1e30] * 16, [1e-30] * 16]
    vectors |= {1000 + i: v for i, v in enumerate(odd)}
    check_vectors(spark, vectors, block_vectors=block_vectors)


def test_vectors_that_cannot_link(spark):
    check_vectors(spark, {1: None, 2: [0.0, 0.0]})
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_near_dedup.near_duplicates(empty).count() == 0
