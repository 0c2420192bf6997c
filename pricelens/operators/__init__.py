"""DataFrame-to-DataFrame operators on long tables keyed by symbol."""
