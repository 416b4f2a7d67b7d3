"""Job definitions that connect operators to their inputs, work folder and outputs."""
