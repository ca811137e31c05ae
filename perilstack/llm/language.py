"""Language of web pages from fused evidence.

Three kinds of evidence are combined as in Bayes' rule:

* the text: a naive Bayes model over the words and word endings of the visible
  text, trained on documents of known language;
* declarations: the page's ``lang`` attribute and the language code or country
  suffix in its address, each weighted by how often such declarations agree
  with the text over all pages;
* the host: how often the host's pages are in each language, smoothed
  towards its registered domain, that towards the top-level domain, and that
  towards all pages.  The counts are grouped aggregates.

Counts are joined back by host, and a host may hold a third of all pages:
the page side of that join is a plain shuffle that adaptive execution splits.

Training uses a bounded sample of ``max_documents`` documents (see
``labelled``).  Defined cases: a page without html or words is judged by its
declarations and host alone; a NULL address has the empty host; repeated pages
are judged each; other columns are ignored; without training documents the
text says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilstack.llm.arrays import find_words, fold_case, mix, range_hashes, text_chunks
from perilstack.llm.labelled import MAX_CHARS, MAX_DOCUMENTS, texts_of
from perilstack.session import cut_lineage

TABLE_BITS = 16
SMOOTHING = 20.0
TEXT_WEIGHT = 0.2

# Country suffixes whose sites are mostly in one language.
COUNTRY_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es",
                     "uk": "en", "us": "en", "au": "en", "ie": "en"}


def text_features(data: np.ndarray, bounds: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and table slot of every word and three-byte word ending; words per text."""
    words = find_words(data, bounds)
    longer = words.end - words.start > 3
    end = words.end[longer]
    endings = mix(range_hashes(fold_case(data), end - 3, end))
    slots = np.concatenate([words.hash, endings]) >> np.uint64(64 - TABLE_BITS)
    return (np.concatenate([words.text, words.text[longer]]), slots.astype(np.int64),
            np.bincount(words.text, minlength=len(bounds) - 1))


def fit_text_model(documents: DataFrame, label: str = "lang",
                   max_documents: int = MAX_DOCUMENTS, max_chars: int = MAX_CHARS
                   ) -> tuple[list[str], np.ndarray]:
    """Sorted labels (languages), and log likelihood of every slot under each label."""
    picked = (documents.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = texts_of(documents, picked, max_chars)
    labels = sample["y"].to_pylist()
    languages = sorted(set(labels))
    counts = np.full((len(languages), 1 << TABLE_BITS), 0.5)
    which = np.array([languages.index(x) for x in labels], dtype=np.int64)
    for first, data, bounds in text_chunks(sample["text"].combine_chunks()):
        text, slot, _ = text_features(data, bounds)
        np.add.at(counts, (which[first + text], slot), 1)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(no_code, r"<[^>]*>", " ")


def detect_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Language of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``documents`` has ``doc_id``,
    ``text`` and ``lang``.  Returns ``page_id``, ``language`` and its
    ``probability``, with the pieces of evidence ``text_language``,
    ``declared`` and ``address``.  Without a single known language all are NULL.
    """
    languages, table = fit_text_model(documents)
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def text_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            scores = np.zeros((batch.num_rows, len(weights)))
            for first, data, bounds in text_chunks(column):
                text, slot, _ = text_features(data, bounds)
                for i, row in enumerate(weights):
                    scores[first:first + len(bounds) - 1, i] = np.bincount(
                        text, weights=row[slot], minlength=len(bounds) - 1)
            scores = (scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) * TEXT_WEIGHT
            odds = pa.ListArray.from_arrays(
                pa.array(np.arange(0, scores.size + 1, max(1, len(weights)))[:batch.num_rows + 1],
                         pa.int32()), pa.array(np.maximum(scores, -30).ravel()))
            yield pa.record_batch([*batch.columns[:-1], odds],
                                  names=[*batch.schema.names[:-1], "text_odds"])

    if not languages:
        return pages.select(F.col("page_id").cast("long"), *[
            F.lit(None).cast(kind).alias(name) for name, kind in (
                ("language", "string"), ("probability", "double"), ("text_language", "string"),
                ("declared", "string"), ("address", "string"))])

    facts = cut_lineage(
        pages.select(F.col("page_id").cast("long"), _host().alias("host"),
                     _declared(languages).alias("declared"), _addressed(languages).alias("address"),
                     visible_text(F.col("html")).alias("text"))
        .mapInArrow(text_scores, "page_id long, host string, declared string, address string, "
                                 "text_odds array<double>"))
    return _fuse(facts, languages)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]*)", 1)), F.lit(""))


def _known(code: Column, languages: list[str]) -> Column:
    return F.when(code.isin(languages), code)


def _declared(languages: list[str]) -> Column:
    tag = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})\b", 1)
    return _known(F.lower(tag), languages)


def _addressed(languages: list[str]) -> Column:
    """Language code that starts the path, else the language of the country suffix."""
    code = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://[^/]*/([a-zA-Z]{2})(?:[/?#]|$)", 1))
    suffix = F.regexp_extract(_host(), r"\.([a-z]+)$", 1)
    countries = F.create_map(*[F.lit(x) for pair in COUNTRY_LANGUAGES.items() for x in pair])
    return F.coalesce(_known(code, languages), _known(F.try_element_at(countries, suffix), languages))


def _fuse(facts: DataFrame, languages: list[str]) -> DataFrame:
    n = len(languages)
    total = F.aggregate("text_odds", F.lit(0.0), lambda s, x: s + F.exp(x))
    facts = (facts.withColumn("text_share", F.transform("text_odds", lambda x: F.exp(x) / total))
             .withColumn("likeliest", F.array_position("text_odds", F.array_max("text_odds")))
             .withColumn("text_language", F.when(
                 F.array_min("text_odds") < 0,
                 F.get(F.array(*map(F.lit, languages)), (F.col("likeliest") - 1).cast("int")))))

    def sums(table: DataFrame, key: str, column: str, size: str) -> DataFrame:
        counts = F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(n)])
        return table.groupBy(key).agg(counts.alias(f"{key}_sums"), F.sum(size).alias(f"{key}_pages"))

    def smoothed(level: str, above: Column) -> Column:
        return F.zip_with(f"{level}_sums", above, lambda x, prior: (x + SMOOTHING * prior)
                          / (F.col(f"{level}_pages") + SMOOTHING))

    hosts = (sums(facts.withColumn("one", F.lit(1)), "host", "text_share", "one")
             .withColumn("domain", F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1))
             .withColumn("top", F.regexp_extract("host", r"([^.]*)$", 1)))
    domains = sums(hosts, "domain", "host_sums", "host_pages")
    tops = sums(hosts, "top", "host_sums", "host_pages")
    agrees = [F.avg((F.col(c) == F.col("text_language")).cast("double")) for c in ("declared", "address")]
    shares = [F.avg(F.get("text_share", F.lit(i))) for i in range(n)]
    *trust, everywhere = facts.agg(*agrees, F.array(*shares)).first()
    everywhere = [x or 1 / n for x in everywhere or [0] * n]
    # What a declaration adds to the log odds of the language that it names.
    gains = [float(np.log(np.clip(x if x is not None else 1 / n, 0.01, 0.99)
                          / (1 - np.clip(x if x is not None else 1 / n, 0.01, 0.99)) * max(1, n - 1)))
             for x in trust]
    above_host = (hosts.join(tops, "top").join(domains, "domain")
                  .withColumn("prior", smoothed("top", F.array(*map(F.lit, everywhere))))
                  .withColumn("prior", smoothed("domain", F.col("prior")))
                  .select("host", "host_sums", "host_pages", "prior"))
    # The page's own text is taken out of its host's counts.
    odds = F.array(*[
        F.get("text_odds", F.lit(i))
        + F.log(F.greatest((F.get("host_sums", F.lit(i)) - F.get("text_share", F.lit(i))
                            + SMOOTHING * F.get("prior", F.lit(i)))
                           / (F.col("host_pages") - 1 + SMOOTHING), F.lit(1e-6)))
        + F.when(F.col("declared") == language, gains[0]).otherwise(0.0)
        + F.when(F.col("address") == language, gains[1]).otherwise(0.0)
        for i, language in enumerate(languages)])
    best = F.array_max("odds")
    place = (F.array_position("odds", best) - 1).cast("int")
    return (facts.join(above_host, "host").withColumn("odds", odds)
            .select("page_id", F.get(F.array(*map(F.lit, languages)), place).alias("language"),
                    (1 / F.aggregate("odds", F.lit(0.0), lambda s, x: s + F.exp(x - best)))
                    .alias("probability"), "text_language", "declared", "address"))
