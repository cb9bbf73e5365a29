"""Analytics reports on readings. Each takes and returns DataFrames without writing any tables."""
