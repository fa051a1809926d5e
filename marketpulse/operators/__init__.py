"""DataFrame-to-DataFrame operators of the three flows and their reports."""
