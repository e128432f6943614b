"""savorank: a Spark-native recommendation and ranking engine for local-business reviews.

Raw venue, review and user dumps become clean tables, reproducible splits and pair features;
a WARP factor model retrieves candidates, a LambdaRank tree ensemble reranks them, and both are
measured with per-user AUC, MAP@K, NDCG and precision. Every step is a DataFrame job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
