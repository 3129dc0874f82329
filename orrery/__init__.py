"""orrery: Spark DataFrame jobs for text ranking, question clustering, survey
cohorts, weather maps, social feeds, word puzzles, images, point masses,
terrain profiles, move graphs and change streams.

Every operator is a function over DataFrames (or Columns) built from the public
PySpark DataFrame, SQL and Structured Streaming APIs, so Catalyst plans, prunes
and distributes the work.
"""

__version__ = "0.1.0"
