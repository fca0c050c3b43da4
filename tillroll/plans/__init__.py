"""Composed jobs: analytic views, reports, the lake layout and the batch loader."""
