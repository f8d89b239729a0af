"""Touching grid cells, within a map tile and across tiles."""

from geotally.operators import hotspots


def test_touching_cells_across_tiles(spark, monkeypatch):
    # Made up for the test: a diagonal over four tiles, a pair on a border, a lone cell, and the same place in another area.
    line = [("X", i, i) for i in range(-150, 250)]
    pair, lone = [("X", 5, 99), ("X", 4, 100)], [("X", 50, 10)]
    cells = spark.createDataFrame(line + pair + lone + [("Y", 0, 0)], "area string, cy long, cx long")
    sizes = []
    components = hotspots.connected_components
    monkeypatch.setattr(hotspots, "connected_components", lambda s, nodes, edges: sizes.append(nodes.count()) or components(s, nodes, edges))
    got = {(r.area, r.cy, r.cx): r.cluster for r in hotspots.touching_cells(cells).collect()}

    def name(area, cy, cx):
        return f"{area}/{cy + 10**9:012d}/{cx + 10**9:012d}"

    want = {c: name("X", -150, -150) for c in line} | {c: name("X", 4, 100) for c in pair}
    want |= {lone[0]: name(*lone[0]), ("Y", 0, 0): name("Y", 0, 0)}
    assert got == want
    assert sizes == [7]  # one group for each tile that a cluster crosses, not one for each cell
