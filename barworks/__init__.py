"""barworks: a Spark-native pipeline for daily price bars across many symbols.

Landed quote files and a stored bar history are cleaned, merged (newest arrival wins),
enriched with per-symbol indicators (returns, opening gaps, rolling VWAP, moving average,
Bollinger bands), rolled up into a monthly mart, and fed to a boosted-tree return model.
Every stage is a DataFrame transformation, so Catalyst plans the work and Spark spreads it
over the cluster.
"""

__version__ = "0.1.0"
