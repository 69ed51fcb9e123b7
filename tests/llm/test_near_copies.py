"""Near copies of texts and vectors against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np

from heplens.llm import near_copies, near_vectors
from heplens.llm.components import connected_components, exact_clusters
from heplens.llm.near_copies import find_near_copies
from heplens.llm.near_vectors import find_near_vectors
from tests.llm.samples import frame, odd_documents, prose


def groups(ids, linked):
    """Smallest reachable id of each, by repeated sweeps."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    lower = {c: c + 32 for c in range(65, 91)}
    words = (text or "").translate(lower).encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def corpus():
    docs = odd_documents()
    base = prose(50, 150).split()
    for i in range(40):  # copies that differ from each other more than from their source
        words = base.copy()
        words[3 + 3 * i % 140] = f"edit{i}"
        words[(70 + 7 * i) % 150] = f"other{i}"
        docs.append((100 + i, " ".join(words)))
    return [*docs, (99, " ".join(base))]


def check(spark):
    docs = corpus()
    sets = {d: shingles(t) for d, t in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least = groups(sets, linked)
    got = find_near_copies(frame(spark, docs)).collect()
    assert sorted(tuple(r) for r in got) == sorted((d, len(sets[d]), least[d], least[d] == d) for d, _ in docs)


def test_near_copies_match_brute_force(spark):
    check(spark)


def test_large_groups_in_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 1500)
    check(spark)


def test_null_ids_and_empty_table(spark):
    got = find_near_copies(frame(spark, [(None, "a b c"), (1, "a b c")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, None, True), (1, 1, True)}
    assert find_near_copies(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:])) + [(100, 101), (101, 100)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_exact_clusters_find_every_link():
    rng = np.random.default_rng(5)
    for _ in range(30):
        links = rng.random((25, 25)) < 0.04
        links |= links.T | np.eye(25, dtype=bool)
        cluster = exact_clusters(25, rng.permutation(25), lambda i: np.flatnonzero(links[i]))
        least = groups(range(25), list(zip(*np.nonzero(links))))
        assert len(set(zip(cluster.tolist(), least.values()))) == len(set(cluster)) == len(set(least.values()))


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    rows = [(i, (centres[i % 20] + rng.standard_normal(16) * 0.13).tolist(), i % 2) for i in range(300)]
    rows += [(500 + i, rows[0][1], 0) for i in range(5)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [1.0, None], 1), (603, [float("nan")] * 16, 1),
             (604, rows[0][1], None), (605, [float("inf")] * 16, 1), (606, [1.0, 2.0], 1), (607, [], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in find_near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] < 600]
    matrix = np.array([r[1] for r in good], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    links = (matrix @ matrix.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    ids = [r[0] for r in good]
    found = sum(got[i][0] for i in ids)
    assert 0.99 * links.sum() <= found <= links.sum()
    least = groups(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(links))])
    assert np.mean([got[i][1] == least[i] for i in ids]) > 0.99
    assert all(got[i] == (0, i, True) for i in range(600, 608))


def test_near_vectors_of_low_rank_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 10)  # 625 cells
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((6000, 8)) @ rng.standard_normal((8, 128)) + 0.05 * rng.standard_normal((6000, 128))
    matrix = matrix.astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(matrix)],
                                 "vec_id bigint, embedding array<float>, label int")
    got = find_near_vectors(rows).collect()
    found = sum(r.n_links for r in got)
    # A link found from one end only counts at both: members of a group have links, and all links come in pairs.
    size = Counter(r.component_id for r in got)
    assert all((r.n_links > 0) == (size[r.component_id] > 1) for r in got) and found % 2 == 0
    matrix = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    links = (matrix @ matrix.T >= 0.93).sum() - len(matrix)
    assert links > 1000 and 0.99 * links <= found <= links


def test_cells_are_visited_in_order_and_none_within_reach_is_left_out():
    rng = np.random.default_rng(6)
    rows = near_vectors._unit(rng.standard_normal((400, 6)))
    index = near_vectors.fit_index(rows, 5, 0.93)
    index.visits = 25
    left, right = index.half_distances(rows)
    grid = (left[:, :, None] + right[:, None, :]).reshape(len(rows), -1)
    everywhere = index.nearest(rows, np.inf)
    assert all((np.diff(grid[i, cells]) >= 0).all() and sorted(cells) == list(range(25))
               for i, cells in enumerate(everywhere))
    home, pruned = index.home(rows), index.nearest(rows, np.sqrt(2 - 2 * 0.93))
    assert [cells[0] for cells in pruned] == home.tolist() and sum(map(len, pruned)) < 0.8 * 25 * len(rows)
    assert all(home[b] in pruned[a] for a, b in zip(*np.nonzero(rows @ rows.T >= 0.93)))
