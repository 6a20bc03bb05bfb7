"""tallyframe: batch and streaming reports on Spark DataFrames.

Word counts over book text, rating histograms and top-k films, friends by
age, spend per customer, minimum temperatures per station, node degrees of a
co-appearance graph, and reproducible k-fold and per-user holdout splits, each
written as a declarative DataFrame plan that Catalyst optimizes and Spark runs
distributed. See README.md for the list of jobs.
"""

__version__ = "0.1.0"
