"""Composite jobs: the daily run, incremental refreshes, the delivery replay and the analysis run."""
