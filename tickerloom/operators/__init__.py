"""DataFrame transformations that process all tickers at once and perform no file I/O."""
