"""Groups of near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from starloom.llm import embeddings


def test_components_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = []
    for group in range(30):
        point = draw.standard_normal(24)
        for _ in range(1 + group % 6):  # each lies near the one before, so the ends are linked only through others
            rows.append((len(rows), group % 2, point.tolist()))
            point = point + 0.13 * np.linalg.norm(point) / np.sqrt(24) * draw.standard_normal(24)
    rows += [(len(rows), 0, rows[-1][2]), (len(rows) + 1, 1, rows[-1][2]), (len(rows) + 2, None, rows[-1][2])]
    unit = np.array([row[2] for row in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([-1 if row[1] is None else row[1] for row in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0) | np.eye(len(rows), dtype=bool)
    smallest = np.arange(len(rows))
    for _ in rows:
        smallest = np.where(linked, smallest, len(rows)).min(axis=1)
    assert any(not linked[i, smallest[i]] for i in range(len(rows)))

    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    assert found == {i: (linked[i].sum() - 1, smallest[i], smallest[i] == i) for i in range(len(rows))}
