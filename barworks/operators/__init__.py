"""DataFrame-to-DataFrame operators: cleaning, merging, indicators, rollups, features, reports."""
