"""Declared schemas of the three raw dumps and the saved factor model.

Declaring the schema skips the inference pass over the input, prunes columns at the scan, and
fails loudly when a dump changes shape.
"""

from pyspark.sql import types as T

ATTRIBUTE_FIELDS = [
    "BusinessAcceptsCreditCards", "RestaurantsReservations", "GoodForKids", "RestaurantsPriceRange2",
    "Ambience", "Alcohol", "NoiseLevel", "WiFi",
]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

VENUES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.StructType([T.StructField(f, T.StringType()) for f in ATTRIBUTE_FIELDS])),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.StructType([T.StructField(d, T.StringType()) for d in WEEKDAYS])),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("compliment_hot", T.LongType()),
    T.StructField("compliment_cool", T.LongType()),
])

VENUE_REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

REVIEWER_VECTORS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

VENUE_VECTORS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

DUMPS = {
    "venues": VENUES,
    "reviewers": REVIEWERS,
    "venue_reviews": VENUE_REVIEWS,
    "reviewer_vectors": REVIEWER_VECTORS,
    "venue_vectors": VENUE_VECTORS,
}
