"""Hard negatives against brute force on made-up vectors, ties and odd rows included."""

import math
import random

import pytest

from farebox.llm.hard_negatives import mine_hard_negatives


def brute_force(rows):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = []
    for anchor in (i for i in rows if i % 50 == 0):
        label, v = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, own) for i, (own, w) in rows.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, own in scored if own != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [37, 20_000])
def test_equals_brute_force(spark, block_rows):
    rng = random.Random(8)
    # Few different components, so that many scores are equal; some are zero or negative.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, 0.7]) for _ in range(6)], rng.randint(0, 2)) for i in range(400)]
    odd = [(500, None, 1), (550, [0.1] * 6, None), (600, [math.nan] * 6, 1), (650, [None] * 6, 1), (700, [], 1),
           (None, [0.5] * 6, 1), (750, [0.5] * 3, 1), rows[0]]
    table = spark.createDataFrame([(*r, "kept out") for r in rows + odd], "n long, e array<double>, label int, id string")
    found = mine_hard_negatives(table, "n", "e", "label", block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert mine_hard_negatives(table.limit(0), "n", "e", "label").count() == 0


def test_products_beyond_doubles_stay_exact(spark):
    big = 2.0 ** 22 + 1
    rows = [(0, [big, 1.0], 0), (1, [big, 0.0], 0), (2, [big * 0.75, 3.0], 1), (3, [big * 0.75, 2.0], 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label")
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
