"""Operators on embeddings against plain versions, with odd rows among the vectors."""

import numpy as np
import pandas as pd
import pytest

from voltframe.llm.blockwise import compare_in_blocks
from voltframe.llm.hard_negatives import mined_negatives
from voltframe.llm.hilbert import curve_keys
from voltframe.llm.learned_partitions import balanced_parts, nearest
from voltframe.llm.neighbours import nearest_rows
from voltframe.llm.spectrum import count_below, leading_eigenpairs
from voltframe.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, part int, block int"
NAN, INF = float("nan"), float("inf")
# Null, non-finite, empty, short and zero vectors, and a null label.
ODD = [(9001, None, 1), (9002, [None, 1.0, 1.0, 1.0], 1), (9003, [NAN, 1.0, 1.0, 1.0], 1), (9004, [INF, 0.0, 0.0, 1.0], 1),
       (9005, [], 2), (9006, [1.0, 2.0], 2), (9000, [0.0, 0.0, 0.0, 0.0], 2), (9008, [0.5, 0.5, 0.5, 0.5], None)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, c, "a", 1, 2, 3) for i, v, c in rows], SCHEMA).repartition(3)


def clustered(n, size, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((20, size))
    x = centres[rng.integers(0, 20, n)] + 0.4 * rng.standard_normal((n, size))
    return (x / 4).astype(np.float32)


def small_rows(seed=0):
    x = clustered(300, 4, seed)
    x[40:60] = x[40]  # equal vectors, so distances and scores tie
    return [(i, [float(v) for v in row], i % 3) for i, row in enumerate(x)]


def test_counts_below_a_shift_equal_those_of_the_eigenvalues():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 12, 30):
        a = rng.standard_normal((size, size))
        a = a + a.T
        for shift in rng.standard_normal(5) * 3:
            assert count_below(a, shift) == (np.linalg.eigvalsh(a) < shift).sum()
    assert count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1, 0.5], [5, 5, 1, 1, 1, 1], [7, 7 - 1e-9, 1, 0, 0, 0], [1, 0, 0, 0, 0, 0], [0] * 6])
def test_leading_eigenpairs_of_known_spectra(spectrum):
    turned = np.linalg.qr(np.random.default_rng(5).standard_normal((6, 6)))[0]
    a = turned @ np.diag(np.array(spectrum, float)) @ turned.T
    a = (a + a.T) / 2
    values, vectors = leading_eigenpairs(a, 4)
    wanted = [v for v in spectrum[:4] if v > 0]
    assert np.allclose(values[:len(wanted)], wanted, rtol=1e-12) and (values[len(wanted):] < 1e-12).all()
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * max(spectrum + [1]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_direct_computation(spark):
    rows = small_rows()
    got = whitened_embeddings(table(spark, rows + rows[:5] + [r for r in ODD if r[0] not in (9000, 9008)]), "vec_id",
                              "embedding", 3, 256).toPandas()
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert len(got) == 3 * 305 and set(got["vec_id"]) == set(range(300)) and (got["n"] == n).all()
    assert got["identity_error"].max() < 1e-10
    for (vec_id, component), row in got.groupby(["vec_id", "component"]):
        assert int(row["deviation"].iloc[0]) == ((n * x[vec_id] - sums) ** 2).sum()
        assert np.isclose(row["explained"].iloc[0], values[component - 1] / values.sum())
    wide = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    firsts = np.unique(x, axis=0, return_index=True)[1]
    assert np.allclose(np.cov(wide.loc[firsts].values.T, bias=True), np.eye(3), atol=1e-9)


def test_whitening_of_huge_entries_is_exact_and_of_no_variance_is_empty(spark):
    rows = [(1, [1e12, 0.0], 0), (2, [-1e12, 3.0], 0)]
    got = whitened_embeddings(table(spark, rows), "vec_id", "embedding", 2, 256).toPandas()
    x = [[int(np.floor(np.float64(np.float32(v)) * 256)) for v in r[1]] for r in rows]
    wanted = {sum((2 * v - a - b) ** 2 for v, a, b in zip(row, *x)) for row in x}
    assert {int(v) for v in got["deviation"]} == wanted
    for same in ([], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, None, 0)]):
        assert whitened_embeddings(table(spark, same), "vec_id", "embedding", 4, 256).count() == 0


def brute_nearest(rows, query_id, k):
    at = np.array(dict((i, v) for i, v, _ in rows)[query_id])
    far = sorted((float(np.sqrt(((np.array(v) - at) ** 2).sum())), i) for i, v, _ in rows if i != query_id)
    return [(i, d) for d, i in far[:k]]


def test_few_vectors_have_exact_neighbours(spark):
    rows = small_rows()
    docs = table(spark, rows + rows[:30] + [r for r in ODD if r[0] != 9008])
    queries = docs.filter("vec_id % 10 = 0")
    got = nearest_rows(docs, queries, "vec_id", "embedding", 7).toPandas()
    assert len(got) == 30 * 7
    for query_id, near in got.groupby("query_id"):
        wanted = brute_nearest(rows, query_id, 7)
        near = near.sort_values("rank")
        assert list(near["vec_id"]) == [i for i, _ in wanted] and list(near["rank"]) == list(range(1, 8))
        assert np.allclose(near["score"], [d for _, d in wanted], rtol=1e-12)


def test_neighbours_of_few_or_no_rows(spark):
    few = table(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 2.0], 0)])
    assert [r["vec_id"] for r in nearest_rows(few, few.filter("vec_id = 0"), "vec_id", "embedding", 10)
            .orderBy("rank").collect()] == [1, 2]
    for rows in ([], [(0, [1.0], 0)], ODD[:5]):
        docs = table(spark, rows)
        assert nearest_rows(docs, docs, "vec_id", "embedding", 10).count() == 0


def test_partitions_find_nine_of_ten_neighbours_while_visiting_a_part_of_them(spark):
    x = clustered(20_000, 16)
    docs = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "embedding": list(x)}))
    got = nearest_rows(docs, docs.filter("vec_id % 100 = 0"), "vec_id", "embedding", 10).toPandas()
    found = got.groupby("query_id")["vec_id"].agg(set)
    exact = nearest(x[::100].astype(float), x.astype(float), 11)
    assert len(found) == 200
    hits = sum(len(found[100 * i] & set(line)) for i, line in enumerate(exact))
    assert hits >= 0.9 * 2000


def test_balanced_parts_are_equal_in_size_and_follow_the_clusters():
    rng = np.random.default_rng(2)
    x = np.repeat(np.eye(4) * 10, 50, axis=0) + 0.1 * rng.standard_normal((200, 4))
    part = balanced_parts(nearest(x, x, 5, skip_own=True), 4)
    assert list(np.bincount(part)) == [50] * 4
    assert all(len(set(part[i:i + 50])) == 1 for i in range(0, 200, 50))


def test_curve_keys_visit_every_cell_by_single_steps():
    for size, bits in ((1, 3), (2, 4), (3, 2), (5, 2), (6, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * size, indexing="ij"), -1).reshape(-1, size)
        keys = curve_keys(cells, bits)
        order = sorted(range(len(keys)), key=keys.__getitem__)
        assert len(set(keys)) == len(keys)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_mined_negatives_equal_a_search_over_all_pairs(spark):
    rows = small_rows(4)
    docs = table(spark, rows + rows[:30] + [r for r in ODD if r[0] != 9000])
    got = mined_negatives(docs, docs.filter("vec_id % 10 = 0"), "vec_id", "label", "embedding", 256, 5, 3, 50, 95)
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    wanted = set()
    for anchor in range(0, 300, 10):
        score = x @ x[anchor]
        order = sorted((i for i in range(300) if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in order if i % 3 == anchor % 3][:5]:
            window = [i for i in order if i % 3 != anchor % 3
                      and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            wanted |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(window[:3], 1)}
    assert {tuple(r) for r in got.collect()} == wanted and len(wanted) > 100


def test_negatives_of_odd_tables(spark):
    for rows in ([], ODD, [(0, [1.0, 0.0], 0), (50, [1.0, 0.0], 0)]):
        docs = table(spark, rows)
        assert mined_negatives(docs, docs, "vec_id", "label", "embedding", 256, 5, 3, 50, 95).count() == 0


def test_blocks_meet_every_pair_once(spark):
    import pyarrow as pa

    def pairs(left, right):
        return pa.table({"a": [a for a in left["a"].to_pylist() for _ in range(len(right))],
                         "b": right["b"].to_pylist() * len(left)})

    left = spark.createDataFrame([(i, i % 2) for i in range(23)], "a long, g int")
    right = spark.createDataFrame([(i, i % 3) for i in range(31)], "b long, g int")
    got = compare_in_blocks(left, right, "g", pairs, "a long, b long", 4, 5).collect()
    wanted = [(a, b) for a in range(23) for b in range(31) if a % 2 == b % 3]
    assert sorted(map(tuple, got)) == wanted
