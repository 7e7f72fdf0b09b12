"""dayloom: a Spark-native product-analytics engine.

It turns raw client logs, store and attribution reports, ad-spend payloads and
cumulative video counters into a detail event table, daily summaries and daily
reports. Every step is a DataFrame -> DataFrame function, so Catalyst plans the
whole chain and nothing passes through the Spark driver.
"""

__all__ = ["params"]
