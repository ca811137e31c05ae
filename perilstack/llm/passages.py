"""Passages that repeat across or within documents, exactly or nearly.

Texts are cut into short paragraphs where a sentence of ``SENTENCE_WORDS`` words
or more ends.  Runs of shorter ones, such as verse, lists and menus, are cut before
the next long sentence and inside where the hash of a sentence is the least within
``SENTENCE_WORDS`` words (see ``cuts_in_runs``).  The cuts follow from the sentences
alone, so a passage copied into the middle of another text is cut there as it was at
home, but for a few words at its ends if short sentences surround it.  Paragraphs are
compared as sets of five-word shingles.  MinHash values in ``BANDS`` bands of
``ROWS`` find the candidates; with 5 bands of 2, two paragraphs of similarity 0.8
miss each other once in 160 times and closer ones hardly ever.  The exact Jaccard
similarity of the texts decides, and connected components form the classes, of
which the first passage stays.

Equal paragraphs count as one text from the start, so one that stands in every
document costs a row per document and no comparison.

Defined cases: NULL texts and paragraphs of fewer than ``SENTENCE_WORDS`` words
hold no passage; rows with a NULL ``doc_id`` are left out; rows that repeat a
``doc_id`` and text count once; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilstack.llm.arrays import Words, find_words, mix, shingles, text_chunks
from perilstack.llm.components import connected_components, link_buckets
from perilstack.llm.near_duplicates import link_blocks, matchable_members, verify_pairs
from perilstack.session import cut_lineage, scratch_path

SENTENCE_WORDS = 7
BANDS = 5
ROWS = 2

_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    1, 2**63, size=BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def cuts_in_runs(stop: np.ndarray, certain: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Which of the sentence ends that are not ``certain`` cuts are cuts as well.

    ``stop`` is the last word of each sentence and ``sentence`` its hash.  An end before
    a long sentence comes first, others by hash; one is a cut if none within
    ``SENTENCE_WORDS`` words comes before it, which leaves as many words between cuts.
    A run of one repeated sentence has equal hashes and is cut at its start only.
    """
    fixed = stop[certain]
    after = np.searchsorted(fixed, stop)
    before_it = np.append(-1, fixed)[after]
    far = (stop - before_it >= SENTENCE_WORDS) & (fixed[after] - stop >= SENTENCE_WORDS)
    open_ends = np.flatnonzero(~certain & far)
    long_next = stop[np.minimum(open_ends + 1, len(stop) - 1)] - stop[open_ends] >= SENTENCE_WORDS
    rank = np.where(long_next, np.uint64(0), sentence[open_ends] | np.uint64(1))
    place = stop[open_ends]
    least = np.ones(len(open_ends), dtype=bool)
    # Each sentence has a word, so only the next few ends can be this near.
    for step in range(1, min(SENTENCE_WORDS, len(open_ends))):
        near = place[step:] - place[:-step] < SENTENCE_WORDS
        later_first = rank[step:] < rank[:-step]
        least[:-step] &= ~(near & later_first)
        least[step:] &= ~(near & ~later_first)
    cuts = np.zeros(len(stop), dtype=bool)
    cuts[open_ends[least]] = True
    return cuts


def cut_paragraphs(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, tuple]:
    """Words, and first word, word count and place of every paragraph that is long enough.

    A place is the text index, first byte, size in bytes and content hash.
    """
    words = find_words(data, bounds)
    n = len(words.hash)
    if n == 0:
        none = np.zeros(0, np.int64)
        return words, none, none, (none, none, none, none)
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
    following = np.append(words.start[1:], len(data))
    last_word = np.append(words.text[1:] != words.text[:-1], True)
    stops = last_word | (ends[following] > ends[words.end])
    stop = np.flatnonzero(stops)
    begin = np.append(0, stop[:-1] + 1)
    in_sentence = (np.arange(n) - np.repeat(begin, stop - begin + 1)).astype(np.uint64)
    sentence = np.add.reduceat(mix(words.hash + in_sentence * _FACTORS[0]), begin)
    certain = (stop - begin + 1 >= SENTENCE_WORDS) | last_word[stop]
    last = stop[certain | cuts_in_runs(stop, certain, sentence)]
    first = np.append(0, last[:-1] + 1)
    count = last - first + 1
    place = (np.arange(n) - np.repeat(first, count)).astype(np.uint64)
    content = np.add.reduceat(mix(words.hash + place * _FACTORS[0]), first)
    text = words.text[first]
    finish = np.where(last_word[last], bounds[text + 1], following[last])
    keep = count >= SENTENCE_WORDS
    return words, first[keep], count[keep], tuple(x[keep] for x in (
        text, words.start[first] - bounds[text], finish - words.start[first], content.view(np.int64)))


def band_keys(words: Words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Bucket of every given paragraph (rows) in every band (columns)."""
    place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    own = Words(np.repeat(np.arange(len(first)), count), words.start[place], words.end[place], words.hash[place])
    owner, found = shingles(own, len(first))
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    keys = np.zeros((len(first), BANDS), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS if len(first) else []):
        value = found * factor
        value ^= value >> np.uint64(32)
        least = np.minimum.reduceat(value * factor, begins)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k))
    return keys.view(np.int64)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content and place of every paragraph."""
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column(1)):
            *_, (text, start, size, content) = cut_paragraphs(data, bounds)
            yield pa.record_batch([pa.array(content), batch.column(0).take(pa.array(row + text)),
                                   pa.array(start), pa.array(size)],
                                  names=["content", "doc_id", "start", "size"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of every paragraph; one that repeats nearby is reported once."""
    for batch in batches:
        for _, data, bounds in text_chunks(batch.column(0)):
            words, first, count, (*_, content) = cut_paragraphs(data, bounds)
            content, one = np.unique(content, return_index=True)
            keys = band_keys(words, first[one], count[one])
            yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(content, BANDS))],
                                  names=["bucket", "doc_id"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the wanted paragraphs."""
    for batch in batches:
        contents, texts = [], []
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            data = text.as_buffer().to_pybytes()
            for place in wanted.as_py():
                contents.append(place["content"])
                texts.append(data[place["start"]:place["start"] + place["size"]].decode("utf-8", "ignore"))
        yield pa.record_batch([pa.array(contents, pa.int64()), pa.array(texts, pa.string())],
                              names=["doc_id", "text"])


def repeated_paragraphs(documents: DataFrame) -> DataFrame:
    """Every passage that has an earlier one like it.

    Returns ``doc_id``, ``start`` and ``size`` in bytes, the ``class_id`` of the
    passage, and ``kept_doc_id`` and ``kept_start`` of the one that stays.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    path = scratch_path(spark, "paragraphs")
    texts.mapInArrow(_places, "content long, doc_id long, start long, size long").write.parquet(path)
    found = spark.read.parquet(path)

    # A paragraph is known by its content here; what shares no bucket with another leaves.
    bucket = Window.partitionBy("bucket")
    members = cut_lineage(
        texts.select("text").mapInArrow(_buckets, "bucket long, doc_id long")
        .repartition("bucket").distinct()
        .withColumn("shared", F.min("doc_id").over(bucket) < F.max("doc_id").over(bucket))
        .where("shared").select("bucket", "doc_id"))
    compared = members.select(F.col("doc_id").alias("content")).distinct().withColumn("compared", F.lit(True))
    contents = cut_lineage(
        found.groupBy("content").agg(F.count("doc_id").alias("n"),
                                     F.min(F.struct("doc_id", "start", "size")).alias("at"))
        .join(compared, "content", "left").where("n > 1 or compared"))
    wanted = (contents.where("compared").groupBy("at.doc_id")
              .agg(F.collect_list(F.struct("content", "at.start", "at.size")).alias("wanted")))
    pieces = cut_lineage(texts.join(wanted, "doc_id").select(F.col("text").cast("binary"), "wanted")
                         .mapInArrow(_cut_out, "doc_id long, text string"))
    # All shingles weigh alike here.
    even = spark.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64), 1))
    links = link_buckets(members, lambda pairs: verify_pairs(pairs, pieces, even),
                         lambda left: matchable_members(left, pieces, even),
                         lambda blocks: link_blocks(blocks, pieces, even))
    classes = connected_components(links)

    repeated = (contents.where("n > 1").select(F.col("content").alias("id"))
                .join(classes, "id", "full")
                .select(F.col("id").alias("content"), F.coalesce("component", "id").alias("class_id")))
    places = found.join(repeated, "content").distinct()
    first = places.groupBy("class_id").agg(F.min(F.struct("doc_id", "start")).alias("kept"))
    return (places.join(first, "class_id")
            .where(F.struct("doc_id", "start") > F.col("kept"))
            .select("doc_id", "start", "size", "class_id", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.start").alias("kept_start")))
