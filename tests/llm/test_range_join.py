"""The range join of vectors against comparing every two of them."""

import numpy as np
import pytest

from marketpulse.llm.range_join import near_vectors

SCHEMA = "vec_id long, embedding array<float>, row int, `a.b` string, n_links long"


def expected(rows, cosine):
    """``(key, links, component)`` of every row, sorted."""
    good = [bool(v) and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    width = max(len(v or []) for _, v in rows)
    unit = np.array([np.pad(np.array(v, np.float32).astype(float), (0, width - len(v))) if ok else np.zeros(width)
                     for (_, v), ok in zip(rows, good)])
    unit /= np.maximum(np.abs(unit).max(axis=1, keepdims=True), 1e-300)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        least = np.array([min([group[i], *group[near[i]]]) for i in range(len(rows))])
        if (least == group).all():
            break
        group = least
    names = {g: min((rows[i][0] for i in np.flatnonzero(group == g) if rows[i][0] is not None), default=None) for g in set(group)}
    return sorted((str(key), int(near[i].sum()), names[group[i]]) for i, (key, _) in enumerate(rows))


def grouped(spark, rows, **settings):
    found = near_vectors(spark.createDataFrame([(*row, 1, "x", 5) for row in rows], SCHEMA), **settings).collect()
    heads = [row.component for row in found if row.kept]
    assert len(heads) == len({(row.component, row.n_links if row.component is None else 0) for row in found})
    return sorted((str(row.key), row.n_links, row.component) for row in found)


@pytest.mark.parametrize("cosine", [0.9, 0.6])
def test_equals_all_pairs(spark, cosine):
    rng = np.random.default_rng(3)
    hot = rng.normal(size=12)
    rows = [hot + rng.normal(size=12) * 0.05 for _ in range(300)]            # a third in one tight group
    rows += [hot + rng.normal(size=12) * 0.45 for _ in range(150)]           # around the bound
    rows += list(rng.normal(size=(300, 12)))
    rows += [hot * 3] * 40 + [rng.normal(size=5) for _ in range(20)]
    keyed = [(int(key), [float(x) for x in vector]) for key, vector in zip(rng.permutation(len(rows)), rows)]
    keyed += [(5_000, None), (5_001, []), (5_002, [0.0] * 12), (5_003, [1.0, None]), (5_004, [float("nan")] * 12),
              (5_005, [float("inf"), 1.0]), (5_006, [1e-30, 1e-30]), (5_007, [1e30, 1e30]), (7, keyed[0][1]), (None, keyed[1][1])]
    want = expected(keyed, cosine)
    assert grouped(spark, keyed, cosine=cosine, rows_a_cell=60) == want
    assert grouped(spark, keyed, cosine=cosine) == want


def test_small_tables(spark):
    assert grouped(spark, []) == []
    assert grouped(spark, [(1, [1.0, 0.0])]) == [("1", 0, 1)]
    assert grouped(spark, [(2, None), (None, None)]) == [("2", 0, 2), ("None", 0, None)]
    with pytest.raises(ValueError):
        grouped(spark, [], cosine=1.0)
