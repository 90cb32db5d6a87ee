"""quarry: Spark-native analytics jobs over posts, ratings, baskets, routes,
trips, reviews, chat streams and sales series."""

__version__ = "0.1.0"
