"""Decision trees, forests and boosting.

``growth`` builds a tree level by level and selects the nodes to search for splits. Four modules find the splits:

- ``thresholds``: exact splits for large nodes, from aggregates computed without shuffling rows.
- ``deviations``: the equivalent search for absolute error.
- ``branches``: exact splits for small nodes, within a single task.
- ``histograms``: splits at bin edges for boosted trees, with ``bundles`` aggregating many features at a time.

``groves`` co-locates the small nodes of many trees with their rows in tasks, and ``spread`` scores with forests that
are too large to broadcast.

MLlib's trees do not support exhaustive threshold search, depths over 30, leaf count limits, best-first growth, second
derivatives or multiclass boosting.
"""
