"""Near copies by the Jaccard similarity of word shingles, as a grouped prefix join.

Every text becomes its set of hashed shingles, ordered from rare to frequent.
Two sets that are similar enough share a shingle among their first few, the
prefix, so only those are joined.  Sets of one size with the same prefix form a
group: pairs of groups are filtered by size and place, and only pairs that pass
are expanded to members and verified on whole sets.

Links are wanted for their components, so large groups of copies need no pair
for each two members.  Every set is first verified against a few others that share
a prefix shingle, in rounds with ever more of them, as long as that links many.
Then all pairs of sets that still lie in different components are verified.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import blocks, tokens
from cadence.llm.components import components

# Each set is verified against this many others in the first round, and against WIDER times as many in each further one.
PARTNERS, WIDER = 8, 16
SIGNED = """id long, n_shingles long, set_key long, group_key long, n_single long,
prefix array<long>, shingles array<long>"""


def shingle_sets(texts: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, ignoring the case of A-Z.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    sets = []
    for run in tokens.runs(texts):
        starts, ends, before = run.words()
        hashes = run.hashes(starts, ends)
        grams = tokens.word_grams(hashes, words)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= words:
                sets.append(np.unique(grams[a : b - words + 1]))
            else:
                sets.append(tokens.word_grams(hashes[a:b], b - a) if b > a else grams[:0])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(blocks.joined(arrays, np.uint64).view(np.int64)))


def _signed(docs: DataFrame, id_column: str, text_column: str, percent: int, words: int) -> DataFrame:
    """Each text's number of shingles and, where it may have a partner, its set and prefix.

    A partner shares at least ``percent`` of a text's shingles, so a text with
    more shingles than the rest that occur nowhere else has none.
    """
    dealt, bits = blocks.deal(docs, id_column, text_column)

    def features(texts: pa.Table) -> np.ndarray:
        return blocks.joined(shingle_sets(texts["text"], words), np.uint64)

    def sign(texts: pa.Table, counts: pa.Table) -> pa.Table:
        sets = shingle_sets(texts["text"], words)
        ranks = blocks.rarity(blocks.joined(sets, np.uint64), counts, bits)
        keys, groups, singles, prefixes, kept, seen, at = [], [], [], [], [], set(), 0
        none = np.zeros(0, np.uint64)
        for shingles in sets:
            n = len(shingles)
            rank = ranks[at : at + n]
            at += n
            single = n - int(np.count_nonzero(rank))
            length = n - -(-percent * n // 100) + 1
            if not n or single >= length:
                keys.append(None), groups.append(None), singles.append(None), prefixes.append(none), kept.append(none)
                continue
            key = int(tokens.mixed(np.bitwise_xor.reduce(tokens.mixed(shingles)) + shingles.sum(keepdims=True)).view(np.int64)[0])
            prefix = shingles[np.lexsort((shingles, rank))[single:length]]
            group = prefix.sum(keepdims=True) * np.uint64(31) + np.uint64(n * 65537 + single)
            keys.append(key), singles.append(single), groups.append(int(tokens.mixed(group).view(np.int64)[0]))
            prefixes.append(none if key in seen else prefix), kept.append(none if key in seen else shingles)
            seen.add(key)
        return pa.table(
            {
                "id": texts["id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array(keys, pa.int64()),
                "group_key": pa.array(groups, pa.int64()),
                "n_single": pa.array(singles, pa.int64()),
                "prefix": _lists(prefixes),
                "shingles": _lists(kept),
            }
        )

    counts = blocks.frequencies(dealt, features, bits)
    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(sign, SIGNED)


def _may_link(a: str, b: str, percent: int) -> F.Column:
    """Whether two sets that share a prefix shingle can still be similar enough, by sizes and the shingle's places."""
    left, right = (f"({x}.size - {x}.place)" for x in (a, b))
    return F.expr(
        f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) "
        f"and (100 + {percent}) * least({left}, {right}) >= {percent} * ({a}.size + {b}.size)"
    )


def _some_partners(near: DataFrame, key: str, count: int = PARTNERS) -> DataFrame:
    """Up to ``count`` of the sets ``a`` near each key."""
    return near.groupBy(key, F.pmod(F.xxhash64("a"), F.lit(count))).agg(F.min("a").alias("a")).select(key, "a")


def _open_places(places: DataFrame, parts: DataFrame) -> DataFrame:
    """The places of prefix shingles whose sets lie in several components, with each one's largest component."""
    placed = places.join(parts, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    mains = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main"))
    return blocks.stored(placed.join(mains.where("low != high").select("shingle", "main"), "shingle"), "open-places")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    whole = sets.select("set_key", "shingles")
    both = pairs.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def link_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, words: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Two texts are linked when their sets of shingles of ``words`` words share
    ``percent`` of their union or more.  A component is named by its smallest
    id.  Texts without words, null ones among them, are linked with nothing.
    Rows that repeat an id are nodes with one name.  A row without an id is
    returned with a null component.  Other columns are ignored.
    """
    signed = blocks.stored(_signed(docs, id_column, text_column, percent, words), "shingle-sets")
    sets = signed.where("size(shingles) > 0").dropDuplicates(["set_key"]).withColumnRenamed("n_shingles", "size")
    sets = blocks.stored(sets.select("set_key", "group_key", "size", "n_single", "prefix", "shingles"), "distinct-sets")
    n_sets = sets.count()
    groups = sets.groupBy("group_key").agg(F.min("set_key").alias("lead"))
    members = sets.select("set_key", "group_key").join(groups, "group_key")
    places = sets.select("set_key", "group_key", "size", "n_single", F.posexplode("prefix").alias("k", "shingle")).select(
        "set_key", "group_key", "size", "shingle", (F.col("n_single") + F.col("k")).alias("place")
    )

    led = places.join(groups, (places.set_key == groups.lead) & (places.group_key == groups.group_key), "left_semi")
    heads = led.groupBy("shingle").agg(F.min(F.struct("set_key", "group_key", "size", "place")).alias("h"))
    heads = heads.select("shingle", "h.*")
    near = led.alias("x").join(heads.alias("y"), "shingle").where("x.group_key != y.group_key").where(_may_link("x", "y", percent))
    near = _some_partners(near.select("x.group_key", F.col("y.set_key").alias("a")), "group_key")
    expanded = near.join(members.select("group_key", "set_key"), "group_key").select("a", F.col("set_key").alias("b"))
    inside = members.where("set_key != lead").select(F.col("lead").alias("a"), F.col("set_key").alias("b"))
    links = blocks.stored(_verified(expanded.union(inside).distinct(), sets, percent), "links")

    parts = components(links).toDF("set_key", "component")
    for turn in itertools.count():
        apart = _open_places(places, parts)
        wider = WIDER**turn
        part = F.pmod(F.xxhash64(F.lit(turn), "set_key"), F.lit(wider))
        heads = apart.where("component = main").groupBy("shingle", part).agg(F.min(F.struct(F.xxhash64("set_key", "shingle", F.lit(turn)), "set_key", "size", "place")).alias("h"))
        near = apart.where("component != main").alias("x").join(heads.select("shingle", "h.*").alias("y"), "shingle")
        near = _some_partners(near.where(_may_link("x", "y", percent)).select("x.set_key", F.col("y.set_key").alias("a")), "set_key", PARTNERS * wider)
        links = blocks.stored(_verified(near.withColumnRenamed("set_key", "b"), sets, percent), "links")
        if 100 * links.count() <= n_sets:
            break
        parts = components(links.union(parts)).toDF("set_key", "component")

    parts = components(links.union(parts)).toDF("set_key", "component")
    apart = _open_places(places, parts)
    pairs = apart.where("component != main").alias("x").join(apart.alias("y"), "shingle")
    pairs = pairs.where("x.component != y.component and (y.component = y.main or x.set_key < y.set_key)").where(_may_link("x", "y", percent))
    pairs = pairs.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct()
    links = blocks.stored(_verified(pairs, sets, percent), "links")
    if not links.isEmpty():
        parts = components(links.union(parts)).toDF("set_key", "component")

    rows = signed.select("id", "n_shingles", "set_key").join(parts, "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    names = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("least_id"))
    rows = rows.join(names, "component", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least_id", "id"))
    return rows.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
