"""Composed batch jobs: landing, the raw layer, exploration, and the (spark, data_dir) entry points in ``jobs``."""
