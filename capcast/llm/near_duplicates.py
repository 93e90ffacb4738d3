"""Groups of documents whose word n-gram sets are nearly equal.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold; the result names each document's connected component. All links
count, and no list of pairs is ever built for a group of copies:

1. N-grams are ordered from rare to frequent, and only a document's rarest
   ones, its prefix, are indexed. Linked documents share an n-gram there.
2. Documents with equal sets fold into one, then documents with equal prefix
   and set size fold into one group, and only groups enter the join.
3. In the list of each shared n-gram, every group is first compared with the
   one whose prefix it opens earliest, the centre of a family of copies. That
   joins families into components with one comparison per entry.
4. What remains is every pair of groups in a list whose members are in
   different components and whose sizes and positions leave a link possible.
   These pairs are expanded to their members and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.llm.components import components
from capcast.llm.storage import released, stored
from capcast.llm.task_arrays import corpus_levels, marked_cells
from capcast.llm.words import find_words, mix, ragged, shingles, sums_by_text, text_slices
from capcast.sources.tables import read_table

#: Cells of the table that names the documents whose whole sets are needed.
_WANTED_BITS = 22
#: Parts of a set whose sizes bound how much two sets can share.
_PARTS = 128


def _keys(part: pa.RecordBatch, words: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-grams as integers in order of rarity, and the texts' bounds."""
    found = find_words(part.column("text"))
    keys, owner = shingles(found.hashes, found.first, words, levels)
    return keys.view(np.int64), np.searchsorted(owner, np.arange(part.num_rows + 1))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _profiles(docs: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """Set size, set digest and prefix of every document."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, bounds = _keys(part, words, levels.value)
            hashes, n = keys.view(np.uint64), np.diff(bounds)
            length = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            prefix = keys[ragged(bounds[:-1], length)]
            ends = np.concatenate([[0], np.cumsum(length)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), _signed(sums_by_text(mix(hashes, 1), bounds)),
                 _signed(sums_by_text(mix(hashes, 2), bounds)),
                 _signed(sums_by_text(mix(prefix.view(np.uint64), 3), ends)), _lists(prefix, length)],
                names=["doc_id", "n", "digest_a", "digest_b", "prefix_key", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n long, digest_a long, digest_b long, prefix_key long, prefix array<long>")


def _id_cells(batch: pa.RecordBatch) -> np.ndarray:
    ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy(zero_copy_only=False)
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - _WANTED_BITS)).astype(np.int64)


def _sets(docs: DataFrame, words: int, levels, ids: DataFrame) -> DataFrame:
    """The whole n-gram set of the documents with the given ids, and of few others, with the sizes of its parts."""
    wanted = docs.sparkSession.sparkContext.broadcast(marked_cells(ids, _id_cells, _WANTED_BITS))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.filter(pa.array(wanted.value[_id_cells(batch)])) for batch in batches):
            keys, bounds = _keys(part, words, levels.value)
            n = np.diff(bounds)
            parts = np.bincount(np.repeat(np.arange(len(n)), n) * _PARTS + keys % _PARTS, minlength=len(n) * _PARTS)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), _lists(keys, n), _lists(parts.astype(np.int32), np.full(len(n), _PARTS))],
                names=["id", "n", "grams", "parts"])

    return docs.select("doc_id", "text").mapInArrow(whole, "id long, n long, grams array<long>, parts array<int>")


def _possible(percent: int, n: str, at: str, m: str, at_other: str):
    """Whether two sets of sizes n and m that first meet at these places can still link."""
    left = F.expr(f"1 + least({n} - {at} - 1, {m} - {at_other} - 1)")
    return (left * 100 >= percent * (F.col(n) + F.col(m) - left)) & F.expr(
        f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """The pairs (a, b), given as a stored table, whose sets are similar enough.

    Two sets share at most the sum of the smaller sizes of each part. That rules
    out most pairs before whole sets are sent to them.
    """
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = stored(_sets(docs, words, levels, ids))

    def joined(pairs: DataFrame, column: str) -> DataFrame:
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col(column).alias("x"), "n"), "a")
                .join(sets.select(F.col("id").alias("b"), F.col(column).alias("y"), F.col("n").alias("m")), "b"))

    def similar(shared: Column) -> Column:
        return shared * 100 >= percent * (F.col("n") + F.col("m") - shared)

    most = F.aggregate(F.zip_with("x", "y", lambda p, q: F.least(p, q)), F.lit(0), lambda total, part: total + part)
    possible = stored(joined(pairs, "parts").filter(similar(most)).select("a", "b"))
    found = stored(joined(possible, "grams").filter(similar(F.size(F.array_intersect("x", "y")))).select("a", "b"))
    released(pairs, sets, possible)
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by white space, with A to Z lower-cased. A text of fewer than
    ``words`` words has its whole sequence as one n-gram. Documents link when
    100 * intersection >= ``percent`` * union.

    Returns doc_id, n_shingles (set size) and component_id, the smallest doc_id
    reachable over links, itself included. A null, empty or blank text has an
    empty set and links to nothing. Repeated rows give repeated rows; a row with
    a null doc_id keeps a null component. An empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    levels = context.broadcast(corpus_levels(docs, words))
    profiles = stored(_profiles(docs, words, percent, levels))
    sizes = stored(profiles.select("doc_id", "n", "digest_a", "digest_b"))

    usable = profiles.filter("n > 0 and doc_id is not null")
    distinct = usable.groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("id"), F.min("prefix_key").alias("prefix_key"), F.min("n").alias("n"))
    groups = distinct.groupBy("prefix_key", "n").agg(F.min("id").alias("group"), F.count("*").alias("members"))
    groups, distinct = stored(groups), stored(distinct)

    entries = (usable.join(groups.select(F.col("group").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("group"), "n", F.posexplode("prefix").alias("at", "gram")))
    # How early a group's prefix meets the n-gram, as one number that the aggregate can carry.
    opening = F.floor(F.col("at").cast("long") * 2**20 / F.col("n"))
    # Counting and joining read the same shuffle.
    entries = entries.select("gram", "group", "n", "at").repartition("gram")
    repeated = entries.groupBy("gram").agg(F.count("*").alias("size"), F.min(F.struct(opening.alias("opening"), "group", "n", "at")).alias("c"))
    shared = stored(entries.join(repeated.filter("size > 1"), "gram").select(
        "gram", "group", "n", "at", F.col("c.group").alias("centre"), F.col("c.n").alias("centre_n"), F.col("c.at").alias("centre_at")))
    released(profiles)

    members = distinct.join(groups.filter("members > 1"), ["prefix_key", "n"]).select("group", "id", "n")
    members = stored(members)

    stars = (shared.filter("group <> centre").filter(_possible(percent, "n", "at", "centre_n", "centre_at"))
             .select(F.col("group").alias("a"), F.col("centre").alias("b"))
             .union(members.filter("id <> group").select("id", "group")).distinct())
    families = stored(components(_verified(stored(stars), docs, words, percent, levels)))

    units = (shared.select("group").distinct().select("group", F.col("group").alias("id"))
             .union(members.select("group", "id")).distinct()
             .join(families.withColumnRenamed("node", "id"), "id", "left")
             .select("group", "id", F.coalesce("component", "id").alias("family")))
    units = stored(units)
    lists = shared.select("gram", "group", "n", "at").union(
        members.select((-1 - F.abs(F.xxhash64("group") / 2).cast("long")).alias("gram"), "group", "n", F.lit(0)).distinct())
    lists = lists.join(units.select("group", "family").distinct(), "group")
    largest = (lists.groupBy("gram", "family").count().groupBy("gram")
               .agg(F.max_by("family", "count").alias("largest"), F.count("*").alias("families")).filter("families > 1"))
    mixed = lists.join(largest.drop("families"), "gram")
    other = mixed.select("gram", F.col("group").alias("group2"), F.col("n").alias("n2"), F.col("at").alias("at2"),
                         F.col("family").alias("family2"))
    open_pairs = (mixed.filter("family <> largest").join(other, "gram")
                  .filter("family <> family2 and (family2 = largest or family < family2)")
                  .filter(_possible(percent, "n", "at", "n2", "at2"))
                  .select("group", "family", "group2", "family2").distinct())
    rest = (open_pairs.join(units.withColumnRenamed("id", "a"), ["group", "family"])
            .join(units.select(F.col("group").alias("group2"), F.col("family").alias("family2"), F.col("id").alias("b")),
                  ["group2", "family2"]).select("a", "b").distinct())
    rest = stored(rest)
    released(shared, units, members, groups)
    links = _verified(rest, docs, words, percent, levels).union(families.select("node", "component"))
    found = components(links)

    named = distinct.join(found, F.col("id") == F.col("node"), "left").select(
        "digest_a", "digest_b", F.coalesce("component", "id").alias("component"))
    return (sizes.join(named, ["digest_a", "digest_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document: sets of 4-word shingles at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables, "documents"), words=4, percent=85)
