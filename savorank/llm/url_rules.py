"""Allow and block rules for URLs, applied by a distributed sort-merge range join.

A host's labels are reversed, so a rule's host covers one interval of the sorted keys, nested in or apart
from every other rule's. URLs and rules are dealt to key ranges; a rule goes to each range it reaches into. One
sweep over each sorted range keeps the rules that are open at the current key on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: URLs looked at for each key range when the ranges are set. Only the balance depends on it.
_SAMPLE = 50


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The text from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a zero character: the keys of a host's subdomains begin with its own."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\0"), F.lit("\0"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, rules first. A rule stays on the stack while the keys begin with its own key."""
    stack: list[tuple[str, str, str, str]] = []
    last, open_rules = None, []
    for batch in batches:
        found_rules, found_verdicts = [], []
        keys, paths, rules, verdicts = (batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict"))
        for key, path, rule, verdict in zip(keys, paths, rules, verdicts):
            if key != last:
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                last, open_rules = key, None
            if rule is not None:
                stack.append((key, path, rule, verdict))
                open_rules = None
                found_rules.append(None)
                found_verdicts.append(None)
                continue
            if open_rules is None:  # the longest rule wins, and block wins a tie
                open_rules = sorted(stack, key=lambda r: (len(r[2]), r[3] == "block"), reverse=True)
            best = next((r for r in open_rules if path.startswith(r[1])), (None, None, None, None))
            found_rules.append(best[2])
            found_verdicts.append(best[3])
        urls = pc.is_null(batch.column("rule"))
        out = batch.set_column(batch.schema.get_field_index("rule"), "rule", pa.array(found_rules, pa.string()))
        out = out.set_column(out.schema.get_field_index("verdict"), "verdict", pa.array(found_verdicts, pa.string()))
        yield out.filter(urls)


def apply_url_rules(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    default: str = "allow") -> DataFrame:
    """(id_column, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``rule`` (host and path, like ``example.com/docs/``) and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the URL's path starts with the rule's; the longest wins. Without a fitting
    rule, ``rule`` is null and ``verdict`` is ``default``. A null URL, or one without ``://``, has an empty host and
    path, which fit no rule. Repeated rows and null ids are kept. Null rules are ignored.
    """
    spark = pages.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    listed = rules.where("rule is not null and verdict is not null").select("rule", "verdict").distinct().select(
        "rule", "verdict", _lower_ascii(F.regexp_extract("rule", r"(?s)^[^/]*", 0)).alias("host"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("path")).where("host != ''")
    listed = listed.withColumn("key", host_key(F.col("host")))

    rows = urls.count()
    share = min(1.0, parts * _SAMPLE / max(rows, 1))
    sample = sorted(r.key for r in urls.select("key").sample(share, seed=1).collect())  # parts * _SAMPLE keys
    bounds = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, salts: pd.Series) -> pd.Series:
        # A key that fills several ranges is spread over them all.
        edges, keys = np.array(bounds, object), keys.to_numpy(object)
        low, high = np.searchsorted(edges, keys, "left"), np.searchsorted(edges, keys, "right")
        return pd.Series(low + salts.to_numpy() % (high - low + 1))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ranges_of(keys: pd.Series) -> pd.Series:
        edges, keys = np.array(bounds, object), keys.to_numpy(object)
        first = np.searchsorted(edges, keys, "left")
        return pd.Series([list(range(a, b + 1)) for a, b in
                        zip(first, np.searchsorted(edges, np.array([k + "\U0010FFFF" for k in keys], object), "right"))])

    salt = F.pmod(F.xxhash64("id", "path"), F.lit(1 << 20))
    dealt = urls.withColumn("range", range_of("key", salt)).withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")})
    spread = listed.withColumn("range", F.explode(ranges_of("key"))).withColumn(
        "id", F.lit(None).cast(urls.schema["id"].dataType))
    swept = (dealt.unionByName(spread).repartitionById(parts, "range")
             .sortWithinPartitions("key", F.col("rule").isNull()))
    result = swept.mapInArrow(_sweep, swept.schema)
    return result.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))

