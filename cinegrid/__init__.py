"""cinegrid: Spark-native batch and streaming jobs for a movie-rating service.

Three workloads share the package:

* rating logs and rating events: per-user mean scores, histograms, catalog
  analytics, de-duplication, quarantine and current-rating maintenance;
* sparse matrices given as coordinate lines: last-write-wins resolution,
  100x100 block tiling and block-wise addition;
* directed graphs given as adjacency lines: fixed-round minimum-label
  propagation, fixpoints and true connected components.

Every operator is a plain function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
