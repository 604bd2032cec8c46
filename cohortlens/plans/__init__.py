"""The reports, each a lazy DataFrame -> DataFrame plan.

Most plans come in two halves: a *partial* aggregate whose rows merge by
addition or max (so it can also be kept as streaming state), and a
*finalize* step over those few rows that applies baselines, thresholds,
rounding and order. ``by`` columns (for example ``year``) run a report per
group in the same jobs.
"""
