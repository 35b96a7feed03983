"""DataFrame-to-DataFrame operators on bars, quotes, the universe and alerts."""
