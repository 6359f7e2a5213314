"""Pipelines and jobs composed from the operators.

Functions named ``run_*`` are jobs: they write their results to the given output directory.
"""
