"""Links between members of buckets, and connected components of the links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilstack.session import cut_lineage

# Groups of up to so many members are compared pair by pair, larger ones in blocks.
PAIRED_UP_TO = 32
BLOCK = 512


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node in ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the links no longer change.  Both steps take a minimum per node and
    join it back, so a node with very many links is aggregated before the
    shuffle and its join partition can be split.  Each round is written to the
    shared checkpoint folder.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = _each(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _each(both.join(least, "a").where("b > a"), ("b", "least")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _each(large.join(least, "a"), ("b", "least"), ("a", "least")).where("a > b")
        edges = cut_lineage(small.distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return (_each(edges, ("a", "b"), ("b", "b")).distinct()
            .withColumnsRenamed({"a": "id", "b": "component"}))


def _each(table: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Rows ``a``, ``b`` for each of the given pairs of columns."""
    return table.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def link_buckets(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                 matchable: Callable[[DataFrame], DataFrame],
                 link_blocks: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar members of each bucket.

    ``members`` has ``bucket`` and ``doc_id``; ``verify`` adds ``similar`` to pairs
    ``a``, ``b``; ``matchable`` leaves out members that cannot be similar to any other
    of their bucket; ``link_blocks`` connects the similar texts of large groups.
    Members are first compared with the most central one of their bucket: the one
    whose buckets hold the most others, as a text shares more with its edited copies
    than they do with each other.  Buckets with the same central member then form one
    group, in which each member unlike the central one is compared with all others,
    also with those that are linked already.
    """
    sizes = members.groupBy("bucket").agg(F.count("doc_id").alias("n")).where("n > 1")
    met = members.join(sizes, "bucket")
    central = met.groupBy("doc_id").agg((-F.sum("n")).alias("rank"))
    met = cut_lineage(met.join(central, "doc_id").select("bucket", "doc_id", "rank"))
    leaders = met.groupBy("bucket").agg(F.min(F.struct("rank", "doc_id")).alias("first"))
    led = (met.join(leaders, "bucket").where("doc_id != first.doc_id")
           .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")).distinct())
    verdicts = cut_lineage(verify(led))

    def unsettled(groups: DataFrame) -> DataFrame:
        """Groups in which a member unlike the central one has others to meet."""
        counts = (groups.groupBy("bucket")
                  .agg(F.count("doc_id").alias("n"), F.count_if(~F.col("settled")).alias("n_open"))
                  .where("n > 1 and n_open > 0"))
        return groups.join(counts, "bucket")

    groups = verdicts.select(F.col("b").alias("bucket"), F.col("a").alias("doc_id"),
                             F.col("similar").alias("settled"))
    rest = cut_lineage(unsettled(groups).select(groups.columns))
    rest = cut_lineage(unsettled(matchable(rest)))

    few = rest.where(F.col("n") <= PAIRED_UP_TO)
    pairs = (few.where("not settled").select("bucket", F.col("doc_id").alias("one"))
             .join(few.select("bucket", F.col("doc_id").alias("two")), "bucket").where("one != two")
             .select(F.greatest("one", "two").alias("a"), F.least("one", "two").alias("b")).distinct())

    def part(count: str) -> tuple[Column, Column]:
        """Block of a member, and all blocks, when ``count`` members are dealt out."""
        n = F.ceil(F.col(count) / BLOCK).cast("int")
        return F.pmod(F.xxhash64("doc_id"), n).cast("int"), F.sequence(F.lit(0), n - 1)

    many = rest.where(F.col("n") > PAIRED_UP_TO)
    (row, rows), (column, columns) = part("n_open"), part("n")
    blocks = (many.where("not settled")
              .select("bucket", "doc_id", row.alias("row"), F.explode(columns).alias("column"),
                      F.lit(True).alias("is_row"))
              .unionByName(many.select("bucket", "doc_id", F.explode(rows).alias("row"),
                                       column.alias("column"), F.lit(False).alias("is_row"))))
    return (verdicts.where("similar").select("a", "b")
            .union(verify(pairs).where("similar").select("a", "b"))
            .union(link_blocks(blocks)))
