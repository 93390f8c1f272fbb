"""Composed jobs: each chains operators and owns its table writes."""
