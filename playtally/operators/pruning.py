"""Exact, early pruning of items that cannot reach the top K.

Nearly all items are far from the top K, and sorting them in every window would dominate the cost of
a chart. So windows are grouped into *blocks* of half a window's length, and a cheap first pass
computes a *threshold* per block: a score that K items are guaranteed to reach in all its windows.
Items below the threshold are dropped. Based on Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks" (2004). Pruning is only an optimization: a block without a threshold keeps
every item.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from playtally.config import ChartSpec
from playtally.functions.time import ceil_to, floor_to
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.windows import clip
from playtally.sources.scratch import materialize


class PruningThresholds:
    """Thresholds from ``tallies`` for ranking ``item`` by ``score`` within each ``per`` group.

    They are materialized so that the planner chooses a join strategy from their actual size.
    """

    def __init__(
        self,
        tallies: DataFrame,
        spec: ChartSpec,
        per: Sequence[str],
        item: str,
        score: str,
    ) -> None:
        self._spec = spec
        self._item = item
        self._score = score
        self._block = [*per, "block"]
        self._block_ms = block_ms = spec.slide_ms * ceil(
            spec.size_ms / spec.slide_ms / 2
        )
        self._touched = (
            f"sequence({floor_to('first_window', block_ms)}, last_window, {block_ms}L)"
        )

        ranked = top_k(
            self._sure_scores(tallies), spec.k, self._block, f"sure DESC, {item}"
        )
        kth_items = ranked.filter(f"rank = {spec.k}")
        thresholds = kth_items.selectExpr(
            *self._block, "sure AS bar", f"{item} AS bar_item"
        )
        self._bars = materialize(thresholds, "bars")

    def _sure_scores(self, tallies: DataFrame) -> DataFrame:
        """Compute ``sure``, a lower bound on each item's score across all windows of a block.

        A positive score is assigned to the first block that starts within or after its range, and
        counts only if it covers that block. A negative score counts in every block it overlaps.
        """
        score = self._score
        anchor_block_expr = ceil_to("first_window", self._block_ms)
        covers_block_condition = (
            f"block + {self._block_ms - self._spec.slide_ms} <= last_window"
        )
        blocks_expr = f"explode(if({score} < 0, {self._touched}, array({anchor_block_expr}))) AS block"
        return aggregate(
            tallies.selectExpr("*", blocks_expr),
            [*self._block, self._item],
            f"sum(if({score} < 0 OR {covers_block_condition}, {score}, 0)) AS sure",
        )

    def contending(self, spans: DataFrame) -> DataFrame:
        """Clip spans to the blocks where they meet the threshold, before exploding into windows."""
        score = self._score
        last_window_expr = f"block + {self._block_ms - self._spec.slide_ms}"
        candidates = (
            spans.selectExpr("*", f"explode({self._touched}) AS block")
            .join(self._bars, self._block, "left")
            .filter(
                f"bar IS NULL OR {score} > bar OR ({score} = bar AND {self._item} <= bar_item)"
            )
        )
        return clip(candidates, "block", last_window_expr).select(*spans.columns)
