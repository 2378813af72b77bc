"""DataFrame transformations and the models fitted on their output.

Only cleaning, profiling, the sketches and the panel aggregation read trip-level data. They all
pre-aggregate before shuffling, so even a zone with a third of all trips causes no data skew. From
the panel onward, each zone has at most one row per hour (8,784 a year) regardless of trip volume,
which makes per-zone windows and model fits safe.
"""
