"""Writers for the exchange formats, each paired with a matching reader."""
