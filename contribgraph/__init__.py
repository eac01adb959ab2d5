"""Contribution-graph analytics on Spark.

Turns commit logs into weighted links between contributors and repositories,
ranks both with weighted PageRank, lays the graph out as a two-dimensional
map, keeps a catalog of repositories and users up to date from a change feed,
and enriches repositories from fetched web pages. Every operator is a
function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
