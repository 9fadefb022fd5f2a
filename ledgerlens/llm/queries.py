"""Jobs ``(spark, data_dir) -> DataFrame`` over the text tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language_id
from ledgerlens.llm.decontaminate import mark_contamination
from ledgerlens.llm.filter_audit import audit_orders, corpus_failures
from ledgerlens.llm.html_text import extract_main_text
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.passage_dedup import remove_repeated_passages
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.secrets import KNOWN_FORMS, find_secrets
from ledgerlens.llm.simhash import near_duplicates
from ledgerlens.llm.stream_packing import concatenate_and_cut
from ledgerlens.llm.url_rules import domain_rule, judge_urls
from ledgerlens.llm.warc import fresh_folder, read_archives, write_archives
from ledgerlens.sources.tables import read_as_stored

#: Domains that are always taken or always left out.
DOMAIN_RULES = [domain_rule("org", "/", "allow"), domain_rule("example.org", "/es/", "block"),
                domain_rule("example.org", "/en/1", "block"), domain_rule("com", "/fr/", "allow"),
                domain_rule("com", "/de/", "block")]


#: Short names under which the audit reports its filters.
FILTER_LETTERS = {"short": "A", "repetitive": "B", "loud": "C", "symbols": "D", "copy": "E"}


def default_tokenizer(file: str = "word_bpe_49k.json") -> str:
    """The tokenizer file that documents are packed with, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_as_stored(spark, data_dir, "pages")
    return (extract_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(read_as_stored(spark, data_dir, "documents"), default_tokenizer())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    marked = mark_contamination(read_as_stored(spark, data_dir, "documents").select("doc_id", "text"),
                                read_as_stored(spark, data_dir, "benchmark"))
    found = marked.select("doc_id", "contamination.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_as_stored(spark, data_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    model = language_id.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.language(model, "text", spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its URL."""
    return judge_urls(read_as_stored(spark, data_dir, "pages").select("page_id", "url"), DOMAIN_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    marked = near_duplicates(read_as_stored(spark, data_dir, "documents"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into WARC archives and report what reading them back gives."""
    pages = read_as_stored(spark, data_dir, "pages")
    folder = fresh_folder(spark, "warc")
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, folder, payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, whether the learned rules keep it, and whether it is toxic."""
    judged, _ = judge_quality(read_as_stored(spark, data_dir, "documents"), read_as_stored(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and where those were."""
    docs = read_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn("n_removed", F.size("removed").cast("long"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by form, a digest of the known forms, and all spans."""
    found = find_secrets(read_as_stored(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN_FORMS))
    return found.select("doc_id", *[_count(form.kind).alias(f"n_{form.kind}") for form in KNOWN_FORMS], F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in each order they can run in."""
    failures = corpus_failures(
        read_as_stored(spark, data_dir, "documents"), read_as_stored(spark, data_dir, "labels"),
        {"good": "quality = 1", "toxic": "toxic = 1"})
    return audit_orders(failures.withColumnsRenamed(FILTER_LETTERS), list(FILTER_LETTERS.values()), ["good", "toxic"])


def streamed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in one stream of tokens, cut into sequences of 2048."""
    return concatenate_and_cut(read_as_stored(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
