"""Table-level jobs: extraction from pages, statement cleanup, prices, items, merges,
relations, derived measures and request planning. Each takes and returns DataFrames."""
