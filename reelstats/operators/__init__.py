"""DataFrame-to-DataFrame operators over the rating tables."""
