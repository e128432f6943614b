"""DataFrame-to-DataFrame operators: cleaning, ratings, ranking, splits, encoding, features,
scoring, candidates and metrics."""
