"""Connected components whose edges shrink from round to round."""

from __future__ import annotations

import random

from civicflow.operators import components


def test_edges_shrink_until_none_is_left(spark, monkeypatch):
    dice = random.Random(5)
    names = dice.sample(range(1000), 120)
    pairs = list(zip(names[:60], names[1:60])) + [(dice.choice(names[60:]), dice.choice(names[60:])) for _ in range(45)]
    label = {n: n for pair in pairs for n in pair}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    sizes, store = [], components.stored

    def counted(df):
        kept = store(df)
        if kept[0].columns == ["a", "b"]:
            sizes.append(kept[0].count())
        return kept

    monkeypatch.setattr(components, "stored", counted)
    found = components.connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    assert {r.node: r.label for r in found.collect()} == label
    assert sizes[0] > sizes[1] and sizes[-1] == 0
