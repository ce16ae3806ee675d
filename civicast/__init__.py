"""civicast: Spark-native analytics and forecasting for timestamped service requests.

The library cleans raw request events, builds a holiday-aware calendar and
gap-free daily series for any set of keys, derives rolling, same-weekday and
period-over-period features, rolls them up to weeks and months, trains and
applies gradient-boosted forecasts with MLlib, reports forecast errors and
writes monthly text summaries through a pluggable generator.

Every function maps DataFrames to DataFrames; Catalyst plans the work.
"""

__version__ = "0.1.0"
