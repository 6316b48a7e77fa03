"""Customer ids that may be one buyer under differently spelled names.

Comparing all names with each other grows with their square. Instead, each name gives keys
such that any two names at distance 2 or less share one:

* what is left of it after taking out up to two characters. Two edits apart, both names can
  be brought to one text by taking out two characters each;
* for long names, which would give too many of these, its three thirds. Two edits leave one
  third as it is, moved by two places at most, so the other name holds it.

Names of middle length give both, so every pair has a kind in common. Names that share a key
are compared in full; customers come in only afterwards, and only where they share a place.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.sources.store import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package installed

MOST_EDITS = 2
LONG = 40  # characters


def compared_form(name: str) -> str:
    """Lower case, composed Unicode, no outer spaces and single inner ones."""
    return re.sub(" +", " ", unicodedata.normalize("NFC", name.lower())).strip(" ")


def thirds(length: int) -> list[tuple[int, int]]:
    edges = [length * k // (MOST_EDITS + 1) for k in range(MOST_EDITS + 2)]
    return list(zip(edges, edges[1:]))


def name_keys(name: str) -> Iterator[str]:
    """Texts of which any two names at distance 2 or less share one."""
    if len(name) <= LONG + MOST_EDITS:
        for count in range(min(MOST_EDITS, len(name)) + 1):
            for gone in combinations(range(len(name)), count):
                yield "".join([name[a + 1 : b] for a, b in zip((-1, *gone), (*gone, len(name)))])
    if len(name) > LONG - MOST_EDITS:
        for length in range(len(name) - MOST_EDITS, len(name) + 1):  # of the shorter name, whose thirds are looked for
            for number, (begin, end) in enumerate(thirds(length)):
                for at in range(max(0, begin - MOST_EDITS), begin + MOST_EDITS + 1):
                    yield f"{length}/{number}/{name[at : at + end - begin]}"


def hash_of(key: str) -> int:
    """64 bits that are the same in every process."""
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def similar_names(names: DataFrame) -> DataFrame:
    """(a, b, distance) of different names (column ``name``, distinct) at distance 2 or less, a before b."""

    @arrow_udf("array<long>")
    def keys(batch: pa.Array) -> pa.Array:
        return pa.array([list({hash_of(key) for key in name_keys(name)}) for name in batch.to_pylist()], pa.list_(pa.int64()))

    keyed = materialize(names.select("name", F.explode(keys("name")).alias("key")), "name_keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    keyed = materialize(keyed.join(shared, "key"), "shared_name_keys")
    pairs = keyed.toDF("key", "a").join(keyed.toDF("key", "b"), "key").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", MOST_EDITS)).where(F.col("distance") >= 0)


def similar_customer_names(order_lines: DataFrame) -> DataFrame:
    """customer_a, customer_b, distance: pairs of ids that share a place and have names at distance 2 or less.

    Pairs that share a name exactly as written are left out.
    """
    form = arrow_udf(lambda names: pa.array(map(compared_form, names.to_pylist()), pa.string()), "string")
    lines = order_lines.where(F.col("customer_id").isNotNull())
    written = lines.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name").distinct()
    forms = written.select("customer_name").distinct().select("customer_name", form("customer_name").alias("name"))
    named = materialize(written.join(forms, "customer_name"), "compared_names")
    places = lines.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select("customer_id", "city", "state").distinct()
    located = materialize(named.join(places, "customer_id"), "located_names")
    sides = [located.select("city", "state", F.col("name").alias(x), F.col("customer_id").alias(f"customer_{x}"), F.col("customer_name").alias(f"written_{x}"))
             for x in "ab"]
    near = similar_names(named.select("name").distinct())
    spelled = sides[0].join(near, "a").join(sides[1], ["city", "state", "b"])
    same = sides[0].join(sides[1].withColumnRenamed("b", "a"), ["city", "state", "a"]).where(F.col("written_a") != F.col("written_b")).withColumn("distance", F.lit(0))
    ids = ["customer_a", "customer_b"]
    found = spelled.select(*ids, "distance").unionByName(same.select(*ids, "distance")).where(F.col("customer_a") != F.col("customer_b"))
    pairs = found.groupBy(F.least(*ids).alias("customer_a"), F.greatest(*ids).alias("customer_b")).agg(F.min("distance").alias("distance"))
    both = pairs.join(written.toDF("customer_a", "written"), "customer_a").join(written.toDF("customer_b", "written"), ["customer_b", "written"])
    return pairs.join(both.select(*ids).distinct(), ids, "left_anti").orderBy(*ids)
