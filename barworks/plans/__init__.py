"""Composed jobs: the daily run over written layers and the table-level entry points."""
