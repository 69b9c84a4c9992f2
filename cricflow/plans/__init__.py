"""Table lineage and the jobs that materialise the tables."""
