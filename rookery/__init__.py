"""rookery: chess game analytics and outcome prediction on Apache Spark.

The library turns raw PGN dumps into game and move tables, builds a star schema
for a warehouse, derives leakage-free rating, clock and player-history features,
and trains, explains and serves a three-class (white win / black win / draw)
boosted-tree model.  Every data step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
