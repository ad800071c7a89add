"""Named reports and jobs over a folder of market tables."""
