"""mattrix: product-catalog analytics for mattress shops, built on Spark DataFrames.

Stored shop pages and crawled product feeds are turned into one clean row per
product variant; the catalog is profiled, featurized (TF-IDF, one-hot,
ordinal and scaled numeric blocks) and served as filtered and item-to-item
similarity recommendations.  Every job is a ``DataFrame -> DataFrame``
function; rules and dictionaries are parameters with the shops' values as
defaults.
"""

__all__ = ["session"]
