"""Spatiotemporal demand analytics on Spark.

Trips are aggregated into a *panel* with one row per pickup zone and hour. The panel feeds all
downstream jobs: rankings, features, demand models, forecasts, zone clusters and event effect
estimates.
"""

__version__ = "0.1.0"
