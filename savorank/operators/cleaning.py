"""Venue cleaning: flatten nested records, select Arizona restaurants, parse and flag attributes.

Every step is a narrow per-row projection or filter, so the cleaning of the venue dump runs without
a shuffle and scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from savorank.functions.text import (
    AMBIENCE_KEYS, integer_text, is_dict_literal, map_flag, map_flag_truthy, parse_dict,
    parse_dict_entries, true_flag, truthy_flag, unquote,
)

# The thirteen venue fields the recommender needs, flattened with their parent name.
SELECTED_COLUMNS = [
    "business_id", "state", "latitude", "longitude", "stars", "review_count",
    "attributes_BusinessAcceptsCreditCards", "attributes_RestaurantsPriceRange2", "attributes_GoodForKids",
    "attributes_Ambience", "attributes_Alcohol", "attributes_RestaurantsReservations", "attributes_NoiseLevel",
]
YES_NO_ATTRIBUTES = [
    "attributes_GoodForKids", "attributes_BusinessAcceptsCreditCards", "attributes_RestaurantsReservations",
]


def _flat_columns(schema: T.StructType, prefix: str, parent: Column | None, sep: str) -> list[Column]:
    cols = []
    for field in schema.fields:
        name = f"{prefix}{sep}{field.name}" if prefix else field.name
        col = F.col(field.name) if parent is None else parent.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            cols.extend(_flat_columns(field.dataType, name, col, sep))
        else:
            cols.append(col.alias(name))
    return cols


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf field, named ``parent_child``; a null struct gives null leaves.

    Values are copied unchanged (the text ``None`` stays text). Arrays are kept whole.
    """
    return df.select(*_flat_columns(df.schema, "", None, sep))


def select_restaurants(venues: DataFrame, state: str = "AZ", min_reviews: int = 20,
                       needle: str = "Restaurants") -> DataFrame:
    """Restaurants of one state with more than ``min_reviews`` reviews and all 13 fields present.

    ``categories`` must contain ``needle`` as a case-sensitive substring; the state must match
    exactly; a null attributes struct makes every attribute field null and drops the venue.
    """
    flat = flatten_nested(venues.select(
        "business_id", "state", "latitude", "longitude", "stars", "review_count", "categories", "attributes"))
    complete = F.lit(True)
    for c in SELECTED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (flat.where(F.col("categories").contains(needle))
            .where(F.col("review_count") > min_reviews)
            .where(complete)
            .where(F.col("state") == state)
            .select(*SELECTED_COLUMNS))


def clean_restaurants(selected: DataFrame) -> DataFrame:
    """Turn selected restaurants into model-ready columns.

    Drops venues whose ambience is ``None`` or malformed. Yes/no attributes and the nine ambience
    keys become 0/1 flags (1 exactly for True). Then drops venues whose price range is not an
    integer or whose alcohol or noise level is ``None`` or unquoted; those two keep the text between
    their quotes and the price range becomes an int.
    """
    amb = parse_dict(F.col("attributes_Ambience"))
    flags = {c: true_flag(F.col(c)) for c in YES_NO_ATTRIBUTES}
    flags.update({k: map_flag(F.col("_amb"), k) for k in AMBIENCE_KEYS})
    return (selected
            .where(is_dict_literal(F.col("attributes_Ambience")))
            .withColumn("_amb", amb)
            .withColumns(flags)
            .withColumn("attributes_RestaurantsPriceRange2", integer_text(F.col("attributes_RestaurantsPriceRange2")))
            .withColumn("attributes_Alcohol", unquote(F.col("attributes_Alcohol")))
            .withColumn("attributes_NoiseLevel", unquote(F.col("attributes_NoiseLevel")))
            .where(F.col("attributes_RestaurantsPriceRange2").isNotNull()
                   & F.col("attributes_Alcohol").isNotNull()
                   & F.col("attributes_NoiseLevel").isNotNull())
            .select("business_id", "latitude", "longitude", "stars", "review_count",
                    "attributes_BusinessAcceptsCreditCards", "attributes_RestaurantsPriceRange2",
                    "attributes_GoodForKids", "attributes_Alcohol", "attributes_RestaurantsReservations",
                    "attributes_NoiseLevel", *AMBIENCE_KEYS))


def truthy_flags(selected: DataFrame) -> DataFrame:
    """The literal truthiness rule for the twelve flags, kept as an option.

    Yes/no attributes give 1 for any non-empty text. An ambience key gives 1 when it is absent or
    True, and 0 when it is False or None. Venues with a malformed ambience are dropped.
    """
    amb = parse_dict(F.col("attributes_Ambience"))
    out = selected.where(is_dict_literal(F.col("attributes_Ambience"))).withColumn("_amb", amb)
    cols = {c: truthy_flag(F.col(c)) for c in YES_NO_ATTRIBUTES}
    cols.update({k: map_flag_truthy(F.col("_amb"), k) for k in AMBIENCE_KEYS})
    return out.withColumns(cols).select("business_id", *YES_NO_ATTRIBUTES, *AMBIENCE_KEYS)


def parse_ambience(venues: DataFrame) -> DataFrame:
    """One row per venue and ambience key: (business_id, ambience_key, value boolean).

    Null, ``None``, ``{}`` and malformed dicts give no rows; a repeated key keeps its last value.
    """
    return (venues.select("business_id", F.explode(parse_dict_entries(F.col("attributes.Ambience"))).alias("e"))
            .select("business_id", F.col("e.key").alias("ambience_key"), F.col("e.value").alias("value")))


def unquote_levels(venues: DataFrame) -> DataFrame:
    """Alcohol, noise level and wifi with their quoting removed (null when there is no quoted part)."""
    return venues.select(
        "business_id",
        unquote(F.col("attributes.Alcohol")).alias("alcohol"),
        unquote(F.col("attributes.NoiseLevel")).alias("noise_level"),
        unquote(F.col("attributes.WiFi")).alias("wifi"),
    )
