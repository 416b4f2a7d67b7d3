"""Reports and graph analyses over the feeds and the published tables."""
