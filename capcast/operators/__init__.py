"""DataFrame-to-DataFrame operators: versions, series, features, rollups."""
