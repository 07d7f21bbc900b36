"""DataFrame-to-DataFrame operators of the market analytics."""
