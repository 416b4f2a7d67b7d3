"""Storage for jobs: scratch tables, versioned outputs and work folders.

This package never overwrites or deletes a caller-supplied path.
"""
