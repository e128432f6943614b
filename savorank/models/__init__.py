"""Learners: the WARP factor model (first level) and the LambdaRank tree ensemble (second level)."""
