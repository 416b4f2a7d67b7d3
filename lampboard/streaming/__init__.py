"""Structured Streaming jobs that keep tables up to date as downloads arrive.

Fetches can arrive weeks late and must still be included, so these jobs don't use watermarks. Each
job maintains an aggregate that is independent of input order and batch boundaries.
"""
