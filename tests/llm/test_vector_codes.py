"""Vector codes against plain distances to every entry, and odd vectors."""

import hashlib
import math

import numpy as np
import pytest

from herdspark.llm import queries, vector_codes


def plain_codes(rows):
    """Codes, errors and final entries of (id, vector) rows, by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    points = np.array([[math.floor(4096 * float(x)) for x in v] for _, v in rows])
    codes, errors, final = [], 0, []
    for part in np.split(points, 8, axis=1):
        books = part[:16].copy()
        for turn in range(7):
            distance = ((part[:, None] - books[None]) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for e in set(nearest.tolist()) if turn < 6 else ():
                own = part[nearest == e].tolist()
                books[e] = [sum(column) // len(own) for column in zip(*own)]
        codes.append(nearest)
        errors = errors + distance.min(axis=1)
        final += [str(x) for x in books.ravel().tolist()]
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, _) in enumerate(rows)}, final


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_match_a_plain_search(spark, data_root, folder):
    found = queries.embedding_codes(spark, f"{data_root}/{folder}").collect()
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    kept = [(r.vec_id, r.embedding) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, components = plain_codes(kept)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes and len(found) == len(kept)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(components).encode()).hexdigest()}
    label, total = {r.vec_id: r.label for r in rows}, {}
    for r in found:
        total[label[r.vec_id]] = total.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == total[label[r.vec_id]] for r in found)


def test_masks_keep_every_entry_within_the_radius():
    rng = np.random.default_rng(1)
    book = vector_codes.Codebook.of(rng.integers(-9, 9, (16, 3)))
    points, radius = rng.integers(-12, 12, (400, 3)), rng.integers(0, 12, 400)
    near = (np.abs(points[:, None] - book.entries[None]) <= radius[:, None, None]).all(axis=2)
    assert (book.candidates(points, radius) == (near * (1 << np.arange(16))).sum(axis=1).astype(np.uint64)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string, code string"
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * 8, None, "x"), (2, [1.0] * 8, "a", None), (2, [1.0] * 8, "a", None), (3, None, "a", None),
           (4, [], "a", None), (5, [1.0] * 7 + [None], "a", None), (6, [nan] * 8, "b", None), (7, [-inf] * 8, "b", None),
           (8, [-0.0001] * 8, None, None)]
    vectors = spark.createDataFrame(odd, schema)
    found = sorted((r.vec_id or 0, r.code, r.error) for r in vector_codes.encode(vectors, vector_codes.learn(vectors)).collect())
    # The first of three equal entries wins; rows with the same id stay apart.
    assert found == [(0, "00" * 8, 0), (2, "00" * 8, 0), (2, "00" * 8, 0), (8, "02" * 8, 0)]
    none = vectors.where("embedding is null")
    assert vector_codes.encode(none, vector_codes.learn(none)).count() == 0
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes.learn(vectors, parts=3)
    with pytest.raises(ValueError, match="too large"):
        vector_codes.learn(spark.createDataFrame([(1, [1e9] * 8, None, None)], schema))
