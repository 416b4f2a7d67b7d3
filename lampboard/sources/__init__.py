"""Readers that parse landed tables, CSV files and JSON documents into typed rows.

Parsers return every input row with a ``readable`` flag, so a single pass produces both the valid
rows and the rows to quarantine.
"""
