"""SimHash and pivot-index near-duplicates against brute force over small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from ordermill.llm import pivot_index
from ordermill.llm.components import smallest_reachable
from ordermill.llm.pivot_index import near_duplicate_vectors
from ordermill.llm.simhash import _spanning_links, drop_near_duplicates, near_duplicates, text_fingerprint


def components(n, close):
    """The smallest member reachable from each of n items; close(i) gives its neighbours."""
    found = [None] * n
    for i in range(n):
        queue = [i] if found[i] is None else []
        while queue:
            at = queue.pop()
            if found[at] is None:
                found[at] = i
                queue.extend(close(at))
    return found


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in " ".join(words).replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \n", "One", "one two", "É é", "a b c a b c a b c"]
    for _ in range(12):
        base = [rnd.choice(words) for _ in range(rnd.choice([5, 60, 900]))]
        for _ in range(6):
            near = list(base)
            near[rnd.randrange(len(near))] = rnd.choice(words)
            rows += [" ".join(near)] * rnd.choice([1, 2])
    return rows


def test_fingerprints_and_components_equal_brute_force(spark, texts):
    prints = [plain_fingerprint(t) for t in texts]
    assert [text_fingerprint(t) & (1 << 64) - 1 for t in texts] == prints
    expected = components(len(texts), lambda i: [j for j, p in enumerate(prints) if (p ^ prints[i]).bit_count() <= 3])
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(expected))


def test_dense_group_of_fingerprints_is_spanned():
    rnd = np.random.default_rng(1)
    prints = np.unique(rnd.integers(0, 1 << 24, 9000, dtype=np.uint64) << np.uint64(7))
    left, right = _spanning_links(prints, 3)
    assert (np.bitwise_count(prints[left] ^ prints[right]) <= 3).all()
    parent = components(len(prints), lambda i: np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3).tolist())
    assert len(left) == len(prints) - len(set(parent))


def test_one_row_of_each_group_stays(spark, texts, tmp_path):
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], "x")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, place string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = drop_near_duplicates(docs)
    prints = [plain_fingerprint(t) for t in texts]
    groups = components(len(texts), lambda i: [j for j, p in enumerate(prints) if (p ^ prints[i]).bit_count() <= 3])
    assert kept.columns == docs.columns and kept.count() == len(set(groups))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, n) for n in range(6, 40)] + [(7, 7), (None, 3), (39, 2), (39, 2)]
    got = {r["node"]: r["component"] for r in smallest_reachable(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: 100 for n in range(101, 161)} | {n: 2 for n in range(5, 40)}


def test_vectors_link_as_brute_force_does(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(120, 24))  # more rows than are compared without pivots
    rows = [c + rnd.normal(size=24) * rnd.choice([0.05, 0.3]) for c in centres for _ in range(20)]
    rows += [rows[0], rows[0] * 1e3]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(len(rows) + i, v) for i, v in enumerate(odd)]
    got = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).toPandas()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    got = got.set_index("vec_id").sort_index()
    links = close.sum(1) - 1
    assert len(got) == len(data) and (got["n_links"][:len(rows)] <= links).all()
    assert got["n_links"][:len(rows)].sum() >= 0.97 * links.sum()
    assert (got["n_links"][len(rows):] == 0).all() and (got["component_id"][len(rows):] == got.index[len(rows):]).all()
    kept = got[:len(rows)]
    linked = components(len(rows), lambda i: np.flatnonzero(close[i]).tolist())
    assert np.mean(kept["component_id"].to_numpy() == np.array(linked)) >= 0.97
    empty = near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert empty.count() == 0


def test_splitting_long_lists_changes_no_link(spark, monkeypatch):
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(60, 16))
    rows = [(c + rnd.normal(size=16) * 0.2).tolist() for c in centres for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").checkpoint()
    results = []
    for block_rows, split_blocks in ((2048, 4), (2048, 0), (100, 1)):
        monkeypatch.setattr(pivot_index, "BLOCK_ROWS", block_rows)
        monkeypatch.setattr(pivot_index, "SPLIT_BLOCKS", split_blocks)
        results.append(sorted(tuple(r) for r in near_duplicate_vectors(df).collect()))
    assert results[0] == results[1] == results[2] and sum(r[1] for r in results[0]) > 10_000


def test_vectors_of_every_length_link(spark):
    rnd = np.random.default_rng(4)
    rows = [rnd.normal(size=8).tolist() for _ in range(50)]
    rare = [1.0, 2.0, 3.0]
    rows += [rare, [1.0, 2.0, 3.1], [1.1, 2.0, 3.0], [-1.0, 2.0, 0.0], [5.0], [7.0], [-1.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(df).collect()}
    assert [got[i] for i in range(50, 57)] == [(2, 50), (2, 50), (2, 50), (0, 53), (1, 54), (1, 54), (0, 56)]
