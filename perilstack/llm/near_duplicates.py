"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the bag of its five-word shingles, each weighing its count times
its inverse document frequency.  Improved consistent weighted sampling (Ioffe,
2010) draws ``BANDS * ROWS`` samples per document; two documents agree on a
sample with the probability of their weighted Jaccard similarity.  Documents
that agree on all samples of a band are candidates, and the exact weighted
Jaccard similarity of their texts decides.  Links form classes by connected
components.

Document frequencies come from all documents.  Each batch reports shingles that
hold more than the share ``FREQUENT`` of its document-shingle pairs; their
sums are within that share of the truth, and at most ``1 / FREQUENT`` shingles
can pass it, which bounds the table that tasks receive.  The share ``COMMON`` of
all documents is added to every frequency: only boilerplate weighs less, and
rarer shingles weigh alike at every corpus size.  Many copies make a text's own
shingles frequent, so a pair also counts as similar if the unweighted
similarity of its shingle sets reaches the threshold.  Plain MinHash values of the
sets, in as many bands, find the candidates for that.

Copies of one text are first reduced to one representative.  Candidates are not
all paired with each other: the members of a band's bucket are compared with its
most central document, and only those unlike it with all others (see
``link_buckets``).  Similar documents differ in weight, or in the size of their sets,
by less than the threshold, so buckets are split by that first, with overlap.

Defined cases: a text without words (NULL, empty, punctuation) is a class of its
own; rows that repeat a ``doc_id`` count once; ties go to the smaller id; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import find_words, mix, shingles, text_chunks
from perilstack.llm.components import connected_components, link_buckets
from perilstack.session import cut_lineage

SIMILAR_FROM = 0.8
BANDS = 14
ROWS = 3
FREQUENT = 1e-5
COMMON = 0.1
# Shingles that a comparison of blocks takes at a time.
SLICE = 4096


def bags(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct shingle, in text and hash order."""
    text, found = shingles(find_words(data, bounds), len(bounds) - 1)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    at = np.flatnonzero(new)
    return text[at], found[at], np.diff(np.append(at, len(text)))


class Rarity:
    """Inverse document frequency of shingles, from the frequent ones in hash order."""

    def __init__(self, hashes: np.ndarray, documents: np.ndarray, n_documents: int):
        self.hashes, self.documents = hashes, documents
        self.n_documents = max(1, n_documents)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(found))
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            seen = np.where(self.hashes[at] == found, self.documents[at], 0)
        return 1 + np.log1p(1 / (COMMON + seen / self.n_documents))


def measure_rarity(texts: DataFrame) -> Broadcast:
    """The parts of ``Rarity`` for all texts, shared with all tasks."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [bags(data, bounds)[1] for _, data, bounds in text_chunks(batch.column(0))]
            found = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
            at = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            count = np.diff(np.append(at, len(found)))
            often = count > max(1, FREQUENT * len(found))
            # The row without a hash carries the batch's totals.
            yield pa.record_batch(
                [pa.array([None, *found[at][often].view(np.int64)], pa.int64()),
                 pa.array([len(found), *count[often]], pa.int64()),
                 pa.array([batch.num_rows, *np.zeros(often.sum(), np.int64)], pa.int64())],
                names=["hash", "n", "texts"])

    counts = (texts.select("text").mapInArrow(frequent, "hash long, n long, texts long")
              .groupBy("hash").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    counts = cut_lineage(counts)
    total = counts.where("hash is null").first()
    floor = FREQUENT * total["n"] if total else 0.0
    top = counts.where(F.col("hash").isNotNull() & (F.col("n") > floor)).toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return texts.sparkSession.sparkContext.broadcast(
        (hashes[order], top["n"].to_numpy()[order], total["texts"] if total else 0))


def weighted_samples(text: np.ndarray, found: np.ndarray, weight: np.ndarray, n_samples: int
                     ) -> np.ndarray:
    """Consistent weighted samples (rows) of every text (columns) that has shingles."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    log_weight = np.log(weight).astype(np.float32)
    factors = np.random.Generator(np.random.PCG64(42)).integers(
        1, 2**63, size=(n_samples, 2), dtype=np.uint64) | np.uint64(1)
    out = np.empty((n_samples, len(starts)), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    unit = np.float32(2**-32)

    def uniform(bits: np.ndarray) -> np.ndarray:
        return (bits.astype(np.uint32).astype(np.float32) + np.float32(0.5)) * unit

    for k in range(n_samples):
        one = found * factors[k, 0]
        one ^= one >> np.uint64(29)
        one *= factors[k, 1]
        two = (one ^ (one >> np.uint64(32))) * factors[k, 0]
        three = (two ^ (two >> np.uint64(31))) * factors[k, 1]
        step = -np.log(uniform(one >> np.uint64(32)) * uniform(two >> np.uint64(32)))
        scale = -np.log(uniform(three >> np.uint64(32)) * uniform(two & low))
        shift = uniform(three & low)
        level = np.floor(log_weight / step + shift)
        value = np.log(scale) - step * (level - shift + 1)
        # Order-preserving bits of the value above bits that name shingle and level.
        bits = value.view(np.int32).astype(np.int64)
        bits = (np.where(bits < 0, ~bits & 0xFFFFFFFF, bits + 2**31)).astype(np.uint64)
        name = (found ^ (level.astype(np.int64).view(np.uint64) * factors[0, 0])) >> np.uint64(32)
        out[k] = np.minimum.reduceat((bits << np.uint64(32)) | name, starts) & low
    return out


def plain_samples(text: np.ndarray, found: np.ndarray, n_samples: int) -> np.ndarray:
    """MinHash values (rows) of the shingle set of every text (columns) that has shingles."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    factors = np.random.Generator(np.random.PCG64(43)).integers(
        1, 2**63, size=n_samples, dtype=np.uint64) | np.uint64(1)
    out = np.empty((n_samples, len(starts)), dtype=np.uint64)
    for k, factor in enumerate(factors):
        value = found * factor
        value ^= value >> np.uint64(32)
        out[k] = np.minimum.reduceat(value * factor, starts)
    return out


def sketch(documents: DataFrame, rarity: Broadcast) -> DataFrame:
    """Text key, weight, set size and band keys of every document that has words.

    The first ``BANDS`` keys are those of the weighted bag, the others those of the set.
    """
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = Rarity(*rarity.value)
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(2)):
                text, found, count = bags(data, bounds)
                if len(text) == 0:
                    continue
                weight = count * rare(found)
                samples = np.concatenate([weighted_samples(text, found, weight, BANDS * ROWS),
                                          plain_samples(text, found, BANDS * ROWS)])
                keys = np.zeros((samples.shape[1], 2 * BANDS), dtype=np.uint64)
                for row in range(ROWS):
                    keys = mix(keys + samples[row::ROWS].T + np.uint64(1))
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                at = pa.array(first + text[starts])
                yield pa.record_batch(
                    [batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(np.add.reduceat(weight, starts)),
                     pa.array(np.diff(np.append(starts, len(text))).astype(np.float64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(0, keys.size + 1, 2 * BANDS), pa.int32()),
                         pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "copy", "weight", "n_shingles", "bands"])

    return (documents.select("doc_id", F.unhex(F.md5("text")).alias("copy"), "text")
            .mapInArrow(bands, "doc_id long, copy binary, weight double, n_shingles double, "
                               "bands array<long>"))


def similarity(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """Jaccard similarity of each pair of texts, weighted or not, whichever is higher."""
    parts = []
    for side, column in enumerate((left, right)):
        for first, data, bounds in text_chunks(column):
            text, found, count = bags(data, bounds)
            parts.append((text + first, found, count, np.full(len(text), side)))
    if not parts:
        return np.zeros(len(left))
    pair, found, count, side = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.lexsort((side, found, pair))
    pair, found, count = pair[order], found[order], count[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (found[1:] == found[:-1]))
    weight = rarity(found)
    common = np.bincount(pair[both], minlength=len(left),
                         weights=np.minimum(count[both], count[both + 1]) * weight[both])
    total = np.bincount(pair, weights=count * weight, minlength=len(left))
    same = np.bincount(pair[both], minlength=len(left))
    either = np.bincount(pair, minlength=len(left)) - same
    return np.maximum(common / np.maximum(total - common, 1e-12), same / np.maximum(either, 1))


def verify_pairs(pairs: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """``a``, ``b`` and ``similar`` for pairs of documents."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = Rarity(*rarity.value)
        for batch in batches:
            close = similarity(batch.column(2), batch.column(3), rare) >= SIMILAR_FROM
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(close)],
                                  names=["a", "b", "similar"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text")
            .mapInArrow(compare, "a long, b long, similar boolean"))


def similar_texts(rows: pa.Array, columns: pa.Array, rarity: Rarity) -> np.ndarray:
    """Whether each text of ``rows`` is similar to each of ``columns``, as a matrix.

    Decides like ``similarity``.  Repeats of a shingle count as shingles of their own,
    so that the products of two 0-1 matrices add up what the texts have in common.
    """
    sides = []
    for texts in (rows, columns):
        parts = [(first + text, found, count) for first, data, bounds in text_chunks(texts)
                 for text, found, count in [bags(data, bounds)]]
        text, found, count = (np.concatenate(part) for part in zip(*parts, strict=True))
        repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        text, found = np.repeat(text, count), np.repeat(found, count)
        name = np.where(repeat == 0, found, mix(found + repeat.astype(np.uint64)))
        weight = rarity(found)
        sides.append((text, name, weight, repeat == 0,
                      np.bincount(text, weights=weight, minlength=len(texts)),
                      np.bincount(text[repeat == 0], minlength=len(texts))))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    weights, first_ones = np.zeros(len(shared)), np.zeros(len(shared), dtype=bool)
    places = []
    for text, name, weight, is_first, _, _ in sides:
        at = np.searchsorted(shared, name)
        known = np.flatnonzero(np.append(shared, 0)[at] == name) if len(shared) else at[:0]
        known = known[np.argsort(at[known], kind="stable")]
        weights[at[known]], first_ones[at[known]] = weight[known], is_first[known]
        places.append((text[known], at[known]))
    common = np.zeros((len(rows), len(columns)))
    same = np.zeros((len(rows), len(columns)))
    for start in range(0, len(shared), SLICE):
        stop = min(start + SLICE, len(shared))
        holds = []
        for (text, at), texts in zip(places, (rows, columns), strict=True):
            low, high = np.searchsorted(at, [start, stop])
            holds.append(np.zeros((len(texts), stop - start)))
            holds[-1][text[low:high], at[low:high] - start] = 1
        common += (holds[0] * weights[start:stop]) @ holds[1].T
        same += (holds[0] * first_ones[start:stop]) @ holds[1].T
    total = sides[0][4][:, None] + sides[1][4] - common
    either = sides[0][5][:, None] + sides[1][5] - same
    return np.maximum(common / np.maximum(total, 1e-12), same / np.maximum(either, 1)) >= SIMILAR_FROM


def link_blocks(blocks: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """Links that connect the similar texts of each block.

    A block (``bucket``, ``row``, ``column``) compares its texts with ``is_row`` with
    those without.  Texts that similar ones connect are linked to one of them each, so
    a block returns no more links than it has texts.
    """
    def connect(block: pa.Table) -> pa.Table:
        rare = Rarity(*rarity.value)
        is_row = block["is_row"].to_numpy()
        texts = block["text"].combine_chunks()
        ids = block["doc_id"].to_numpy()
        rows, columns = np.flatnonzero(is_row), np.flatnonzero(~is_row)
        links = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if len(rows) == 0 or len(columns) == 0:
            return links
        close = similar_texts(texts.take(pa.array(rows)), texts.take(pa.array(columns)), rare)
        none = len(columns)
        label, before = np.arange(none), None
        while before is None or (label != before).any():
            before = label
            of_row = np.where(close, label, none).min(axis=1)
            label = np.minimum(label, np.where(close, of_row[:, None], none).min(axis=0))
        linked = of_row < none
        a = np.concatenate([ids[rows[linked]], ids[columns]])
        b = ids[columns[np.concatenate([of_row[linked], label])]]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (blocks.join(texts.select("doc_id", "text"), "doc_id")
            .groupBy("bucket", "row", "column").applyInArrow(connect, "a long, b long"))


def matchable_members(members: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """Members of buckets without those that cannot be similar to any other of theirs.

    Shingles that no other member has are a text's own.  Of two texts with weights
    ``v`` and ``w``, of which ``p`` and ``q`` are own, at most ``v - p`` is common
    and at least ``v + q`` is in either, so their similarity is at most
    ``(v - p) / (v + q)``.  The smallest ``q`` of the bucket bounds it for all
    partners at once, without looking at pairs.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = Rarity(*rarity.value)
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                text, found, count = bags(data, bounds)
                weight = count * rare(found)
                yield pa.record_batch(
                    [pa.array(found.view(np.int64)), batch.column(0).take(pa.array(first + text)),
                     pa.array(weight), pa.array(np.bincount(text, weights=weight)[text]),
                     pa.array(np.bincount(text)[text])],
                    names=["hash", "doc_id", "weight", "all_weight", "all_n"])

    own = (texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
           .select("doc_id", "text")
           .mapInArrow(weigh, "hash long, doc_id long, weight double, all_weight double, all_n long")
           .groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"),
                                *[F.max(c).alias(c) for c in ("weight", "all_weight", "all_n")])
           .where("doc_id = last").groupBy("doc_id")
           .agg(F.sum("weight").alias("own_weight"), F.count("hash").alias("own_n"),
                F.max("all_weight").alias("all_weight"), F.max("all_n").alias("all_n")))
    known = members.join(own, "doc_id", "left")
    least = known.groupBy("bucket").agg(
        *[F.min(F.coalesce(c, F.lit(0))).alias(f"least_{c}") for c in ("own_weight", "own_n")])

    def possible(kind: str) -> Column:
        whole, own_part = F.col(f"all_{kind}"), F.col(f"own_{kind}")
        # The margin covers rounding in the sums.
        return whole - own_part >= (SIMILAR_FROM - 1e-9) * (whole + F.col(f"least_own_{kind}"))

    return (known.join(least, "bucket")
            .where(F.col("all_n").isNull() | possible("weight") | possible("n"))
            .select(members.columns))


def find_links(sketches: DataFrame, documents: DataFrame, rarity: Broadcast) -> DataFrame:
    """Links between similar texts, one document standing for each text."""
    single = (sketches.groupBy("copy")
              .agg(F.min(F.struct("doc_id", "weight", "n_shingles", "bands")).alias("x")).select("x.*"))
    size = F.when(F.col("band") < BANDS, F.col("weight")).otherwise(F.col("n_shingles"))
    # The margin keeps sizes that differ by just the threshold in neighbouring classes.
    size_class = F.floor(F.log(size) / (1e-9 - F.log(F.lit(SIMILAR_FROM))))
    members = (single
               .select("doc_id", "weight", "n_shingles", F.posexplode("bands").alias("band", "key"))
               .select("doc_id", "band", "key",
                       F.explode(F.array(size_class, size_class + 1)).alias("class"))
               .select("doc_id", F.xxhash64("class", "band", "key").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("doc_id").alias("n")).where("n > 1")
    members = cut_lineage(members.join(shared, "bucket").select("bucket", "doc_id"))
    texts = cut_lineage(documents.join(members.select("doc_id").distinct(), "doc_id")
                        .select("doc_id", "text"))
    return link_buckets(members, lambda pairs: verify_pairs(pairs, texts, rarity),
                        lambda left: matchable_members(left, texts, rarity),
                        lambda blocks: link_blocks(blocks, texts, rarity))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Class of every document.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class) and
    ``is_kept`` (whether the document is that smallest one).
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rarity = measure_rarity(texts)
    sketches = cut_lineage(sketch(texts, rarity))
    classes = connected_components(find_links(sketches, texts, rarity))
    first = sketches.groupBy("copy").agg(F.min("doc_id").alias("id"))
    named = (first.join(classes, "id", "left")
             .select("copy", F.coalesce("component", "id").alias("class_id")))
    found = (sketches.select("doc_id", "copy").join(named, "copy")
             .groupBy("doc_id").agg(F.min("class_id").alias("class_id")))
    return (texts.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("is_kept", F.col("doc_id") == F.col("class_id")))
