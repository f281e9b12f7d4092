"""DataFrame-to-DataFrame steps of the market pipeline."""
