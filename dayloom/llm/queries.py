"""Named corpus jobs: each reads its table from a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import bpe, language, licenses, near, packing, quality, secrets, suffixes, vector_packing, vectors, warc
from dayloom.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    ledger = quality.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"),
        "failed_bits",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every document's token pieces in training sequences of at most 2048 ids."""
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed_pieces(_table(spark, folder, "documents"))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into as few sequences as possible, without cutting documents that fit into one."""
    pieces = vector_packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    length = (F.length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def held_out() -> Column:
    """True for the fourth of all documents that language models are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model trained on labelled documents outside the held-out ones."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("row.doc_id", "lang_pred", "score", "accepted").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted"
    )


def language_model(docs: DataFrame) -> language.LanguageModel | None:
    """A model of the labelled documents outside the held-out ones; None where there are none."""
    texts, labels = language.labelled_sample(docs, ~held_out())
    return language.train(texts, labels) if texts else None


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = new_work_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_pages(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    rows = vectors.integer_vectors(_table(spark, folder, "embeddings"))
    return vectors.top_products(rows, F.col("id") % 50 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and the places of all."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs).checkpoint()
    found = secrets.findings_by_path(docs, ledger)
    return found.select(
        "row.doc_id",
        *(secrets.count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
        F.sha2(secrets.spans_text(secrets.of_kinds(F.col("spans"), secrets.BASE_KINDS)), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near.classify(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with the families they name."""
    docs = _table(spark, folder, "documents")
    found = licenses.scan(docs, licenses.train(licenses.ordinary_paragraphs(docs)))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), F.size("notices").cast("long").alias("n_notices"), "notices")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    found = suffixes.repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "rest.doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
