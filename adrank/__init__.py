"""adrank: daily ad-product rankings and reports on Apache Spark.

The library turns two raw event logs (ad impressions and clicks, product-page
views) and an allow-list of active advertisers into per-advertiser daily
rankings of products, by click-through rate and by views, publishes them to
date-partitioned tables or a database, and answers recommendation, history and
statistics questions over the published rankings.  Everything is expressed as
DataFrame plans so that Catalyst and adaptive execution choose the physical
strategy.
"""

__version__ = "0.1.0"
