"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target from its weight and its size. The mix is cut into blocks of equal word count, and the
blocks go to the sources by the highest quotients of target / (2 * seats + 1). A source's quota is then
filled from its documents in a seeded random order, whole passes first. A source whose target is smaller than a block
gets its target itself, so that it isn't lost beside large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savorank.operators.ranking import rank_within, running_total
from savorank.session import fresh_dir
from savorank.sources.storage import materialize

BLOCK_WORDS = 100


def source_targets(sources: DataFrame, weights: tuple[float, ...], percent: int, most_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of ``percent`` % of all words by weight.

    Sources in code point order, null last, take the weights in turn. No target exceeds ``most_repeats`` times
    its source's size; what is cut off goes to the others by weight.
    """
    ranked = rank_within(sources, [], [F.col("source").isNull(), F.col("source")], "place")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.element_at(listed, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * most_repeats
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level = 0.0
    while True:  # words per unit of weight; rises until the sources held at their limit stay the same
        full = F.col("weight") * level >= limit
        held, free = ranked.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (budget - (held or 0)) / free if free else level
        if higher <= level:
            break
        level = higher
    return ranked.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("place", "weight")


def apportion(sources: DataFrame, seats: int) -> DataFrame:
    """Add ``quota``: ``seats`` seats dealt in proportion to ``target`` by the highest quotients (Sainte-Lague).

    A source with target t holds round(t * scale) seats for one common scale. The scale is closed in on by sums
    over all sources, and seats that are tied at the end go to the highest next quotients.
    """
    total, count = sources.agg(F.sum("target"), F.count(F.lit(1))).first()
    if not total:
        return sources.withColumn("quota", F.lit(0).cast("long"))
    held = lambda scale: F.floor(F.col("target") * scale + 0.5)
    low, high = max(0.0, (seats - count) / total), (seats + count) / total
    for _ in range(8):
        scales = [low + (high - low) * i / 32 for i in range(33)]
        sums = sources.agg(*[F.sum(held(s)).alias(f"s{i}") for i, s in enumerate(scales)]).first()
        at = max((i for i, s in enumerate(sums) if s <= seats), default=0)
        low, high, dealt = scales[at], scales[min(at + 1, 32)], sums[at]
        if dealt == seats:
            break
    quotas = sources.withColumn("quota", held(low))
    if dealt < seats:
        quotient = F.col("target") / (2 * F.col("quota") + 1)
        ranked = rank_within(quotas, [], [-quotient, F.col("source").isNull(), F.col("source")], "turn")
        quotas = ranked.withColumn("quota", F.col("quota") + (F.col("turn") <= seats - dealt).cast("long")).drop("turn")
    return quotas


def _turn(seed: int, name: str, number: str) -> Column:
    """Documents of a source are taken in the order of this."""
    return F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("name"), F.col(number).alias("id"))


def _taken(documents: DataFrame, id_column: str, text_column: str, source_column: str, weights: tuple[float, ...], percent: int,
           most_repeats: int, seed: int, order_column: str | None) -> DataFrame:
    """(id, source, turn, size, source_size, target, taken) for every row."""
    spark = documents.sparkSession
    words = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    folder = fresh_dir(spark, "mix")
    sized = materialize(documents.select(
        F.col(id_column).alias("id"), F.col(order_column or id_column).alias("name"), F.col(source_column).alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size")), f"{folder}/sizes")
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")), f"{folder}/sources")
    sources = materialize(source_targets(sources, weights, percent, most_repeats), f"{folder}/targets")
    large = sources.where(F.col("target") >= BLOCK_WORDS)
    seats = round((large.agg(F.sum("target")).first()[0] or 0) / BLOCK_WORDS)
    dealt = apportion(large, seats).withColumn("quota", F.col("quota") * BLOCK_WORDS)
    small = sources.where(F.col("target") < BLOCK_WORDS).withColumn("quota", F.round("target").cast("long"))
    quotas = materialize(dealt.unionByName(small), f"{folder}/quotas")  # in words

    placed = running_total(sized.withColumn("turn", _turn(seed, "name", "id")), ["source"], ["turn"], "size", "end")
    match = placed["source"].eqNullSafe(quotas["source"])
    mixed = placed.join(quotas, match).drop(quotas["source"])
    words = F.least(F.col("quota"), F.col("source_size") * most_repeats)
    mixed = mixed.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
    rest = words - F.col("passes") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    return mixed.withColumn("taken", (F.col("passes") * F.col("size") + part).cast("long"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), percent: int = 150,
                most_repeats: int = 2, seed: int = 11) -> DataFrame:
    """(id, size, source_size, target, taken) for every row; ``taken`` counts the words that the mix takes.

    A size is the number of words, 0 for null. Only the documents at the end of a source's quota are taken in
    part, so a source misses its target by about one block. Null is a source of its own. Rows that repeat an id
    count on their own. The same input gives the same mix.
    """
    taken = _taken(documents, id_column, text_column, source_column, weights, percent, most_repeats, seed, None)
    return taken.select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def repeat_documents(documents: DataFrame, number_column: str, id_column: str = "doc_id", text_column: str = "text",
                     source_column: str = "source", weights: tuple[float, ...] = (5, 2, 1), percent: int = 150,
                     most_repeats: int = 2, seed: int = 11) -> DataFrame:
    """The mix of ``mix_sources`` in whole documents: each row as many times as the mix takes it, to the nearest copy.

    ``number_column`` tells rows apart that share an id. In its source's order a row is taken as often as the last one or once more. So
    one small row per source says where the copies change, and the documents themselves aren't shuffled.
    """
    spark = documents.sparkSession
    taken = _taken(documents, number_column, text_column, source_column, weights, percent, most_repeats, seed, id_column)
    copies = taken.where("size > 0").withColumn("copies", F.round(F.col("taken") / F.col("size")).cast("int"))
    counts = copies.groupBy("source", "copies").agg(F.max("turn").alias("last"))
    limits = counts.groupBy("source").agg(F.min("copies").alias("least"), F.max("copies").alias("most"),
                                          F.max_by("last", "copies").alias("last"))
    limits = materialize(limits.withColumnRenamed("source", "of"), fresh_dir(spark, "copies"))
    if limits.count() * 100 <= 32 << 20:
        limits = F.broadcast(limits)
    times = F.when(_turn(seed, id_column, number_column) <= F.col("last"), F.col("most")).otherwise(F.col("least"))
    rows = documents.where(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.join(limits, F.col(source_column).eqNullSafe(F.col("of")))
    return rows.select(*documents.columns, F.explode(F.array_repeat(F.lit(1), times)).alias("copy")).drop("copy")
