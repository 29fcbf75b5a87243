"""Jobs that run the operators over the tables of a data folder and report on each row."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, html_extract, language_id, lexical_search, near_dedup, packing, phrase_graph, sharding, simhash, suffix_dedup, warc, whitening
from strata.llm.staging import Staging
from strata.sources.tables import TableFolder

log = logging.getLogger(__name__)


def shard_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the global shuffle puts each document among 40 shards, read back from the shards."""
    docs = TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"])
    stored = sharding.shuffle_into_shards(docs, Staging(spark, "shards").path("documents"), 40)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with a few edits."""
    tables = TableFolder(sf_dir)
    return decontaminate.benchmark_matches(
        tables.read(spark, "documents", ["doc_id", "text"]), tables.read(spark, "benchmark")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_dedup.duplicate_texts(TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"]))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    docs = TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"])
    pieces = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents is never learned from."""
    docs = TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    filters = language_id.learn_languages(docs.filter(~held_out))
    predicted = language_id.predict_languages(docs.select("doc_id", "text"), filters)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    docs = TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"])
    cut = suffix_dedup.remove_repeated_bytes(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_phrases_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without sequences of 20 words that occur earlier."""
    docs = TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"])
    cut = phrase_graph.remove_repeated_phrases(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, with the number of links found to it."""
    return near_dedup.near_duplicates(TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"]))


def log_gaps(found: DataFrame) -> int:
    """Log every gap in what was read from archives, and return their number."""
    gaps = 0
    for gap in found.filter("error IS NOT NULL").select("file", "start", "end", "error").toLocalIterator():
        log.warning("%s: no record in bytes %d to %d: %s", *gap)
        gaps += 1
    return gaps


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and report each as the archives give it back.

    Damaged stretches of an archive hold no record; each is logged with its file and bytes.
    """
    path = Staging(spark, "warc").path("archives")
    warc.write_archives(TableFolder(sf_dir).read(spark, "pages", ["page_id", "url", "html"]), path)
    found = warc.read_archives(spark, path).select(
        "file",
        "start",
        "end",
        "error",
        warc.page_number("record_id").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        warc.page_number("refers_to").cast("long").alias("refers_to"),
    )
    found = Staging(spark, "warc-records").keep(found, "records")
    log_gaps(found)
    records = found.filter("error IS NULL").drop("file", "start", "end", "error")
    responses = (
        records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("own_bytes").alias("first_bytes"))
    )
    return records.join(responses, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("first_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = TableFolder(sf_dir).read(spark, "pages", ["page_id", "url", "html"])
    texts = html_extract.extract_main_text(pages, html_extract.train_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and the group of documents that similar fingerprints connect."""
    found = simhash.similar_fingerprints(TableFolder(sf_dir).read(spark, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def best_documents_of_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that each benchmark item is most likely taken from, by shared terms."""
    tables = TableFolder(sf_dir)
    return lexical_search.best_documents(tables.read(spark, "documents", ["doc_id", "text"]), tables.read(spark, "benchmark"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all, each component scaled to variance one.

    A deviation beyond 64 bits is NULL; a few million embeddings reach it.
    """
    vectors = TableFolder(sf_dir).read(spark, "embeddings", ["vec_id", "embedding"])
    fit = whitening.fit_whitening(vectors, "embedding", components=8)
    whitened = whitening.whiten(vectors, fit, "embedding")
    count, kept = (0, 0) if fit is None else (fit.count, len(fit.variances))
    error = whitening.identity_error(whitened, kept)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]) if kept else F.array().cast("array<double>")
    return whitened.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
