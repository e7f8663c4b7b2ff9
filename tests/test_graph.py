"""Connected components: every shape of graph in few rounds."""

import random

from rivulet.operators import graph


def test_long_chains_and_crowds_take_few_rounds(spark, monkeypatch):
    """A chain whose nodes stand in no order, a grid and a star, against the smallest node of each."""
    chain = random.Random(7).sample(range(1000, 1400), 400)
    grid = [(2000 + 20 * a + b, 2000 + 20 * (a + down) + b + 1 - down) for a in range(19) for b in range(19) for down in (0, 1)]
    edges = [*zip(chain, chain[1:]), *grid, *((5000, 5000 + i) for i in range(50))]
    written, plain = [], graph.materialize_turn

    def counted(labels, path, turn):
        written.append(turn)
        return plain(labels, path, turn)

    monkeypatch.setattr(graph, "materialize_turn", counted)
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "one long, other long")).collect()}
    assert got == {node: max(first for first in (1000, 2000, 5000) if first <= node) for edge in edges for node in edge}
    assert len(written) <= 16
