"""Whole-table jobs: read the warehouse tables, run operators, write results."""
