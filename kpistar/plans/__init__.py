"""Composite jobs: checks runner, audit, dashboard datasets, reporting refresh."""
