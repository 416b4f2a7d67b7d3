"""Reusable DataFrame transformations from which the jobs are composed."""
