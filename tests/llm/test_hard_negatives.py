"""Hard negatives equal a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives as mining

SCHEMA = "id long, label int, embedding array<float>, vector string, slot int"


def plain_search(rows, is_anchor):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, (kind, other) in whole.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            found |= {(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fit)}
    return found


def vectors(seed, n, spread):
    """Clusters of like vectors of unlike length, with ties, gaps and values that are no numbers."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre, long = draw.choice(centres), draw.choice([0.2, 1, 3])
        rows.append((i * 3, draw.randrange(3), [float(int(64 * long * (c + draw.gauss(0, spread)))) / 64 for c in centre], "x", 1))
    twin = rows[0][2]
    odd = [(-1, 1, twin), (-2, 2, twin), (-6, 1, twin), (None, 1, twin), (-3, None, twin), (-4, 1, None), (-5, 1, [None] * 8), (-7, 0, [float("nan")] * 8), (-8, 0, [float("inf")] * 8), (-9, 0, [0.0] * 8), (-12, 0, [1.0])]
    return rows + [(*r, None, None) for r in odd]


@pytest.mark.parametrize("spread", [0.1, 0.8])
@pytest.mark.parametrize("block", [7, 8192])
def test_equals_a_plain_search(spark, monkeypatch, spread, block):
    monkeypatch.setattr(mining, "ANCHORS", block)
    rows = vectors(5, 150, spread)
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 6 == 0).collect()
    assert found and {tuple(r) for r in found} == plain_search(rows, lambda i: i % 6 == 0)
    assert len(found) == len(set(found))


def test_narrow_ranges_leave_few_vectors_to_score():
    rows = [r for r in vectors(6, 400, 0.05) if r[0] is not None and r[0] >= 0]
    import pyarrow as pa

    table = pa.table({"id": [r[0] for r in rows], "label": [r[1] for r in rows], "vector": [[math.floor(256 * x) for x in r[2]] for r in rows]})
    bucket = mining.Bucket.of(table, 8)
    low = (0.98 * bucket.lengths * bucket.lengths.max()).astype("int64")
    block = mining.Block(bucket, low[:, None], low[:, None], True, 5)
    scored = sum(len(a) for a, _, _ in mining.feasible_pairs(block, low, bucket))
    assert 0 < scored < len(rows) ** 2 / 4


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame(vectors(7, 5, 1), SCHEMA)
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table.limit(0), F.col("id") % 6 == 0).count() == 0
