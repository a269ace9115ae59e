"""DataFrame-to-DataFrame building blocks, grouped by the feed they serve."""
