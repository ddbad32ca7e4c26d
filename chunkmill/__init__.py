"""chunkmill: DataFrame jobs that cut, count, search and reassemble ordered record data.

Every public function takes and returns Spark DataFrames, so a job is one lazy plan that
Catalyst optimises and the cluster runs in parallel. See the README for the job list.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
