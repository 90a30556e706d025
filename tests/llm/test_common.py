"""Join sides are broadcast by their rows, not by the size of their files."""

from __future__ import annotations

from advisorlake.llm.common import materialize, small_side


def test_large_sides_join_by_shuffle(spark, capsys):
    side = materialize(spark.range(50), "side")
    for most, join in [(50, "BroadcastHashJoin"), (49, "SortMergeJoin")]:
        side.join(small_side(side, most=most), "id").explain()
        assert join in capsys.readouterr().out
