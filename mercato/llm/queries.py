"""The operators of this package applied to whole tables: one function of a session and a folder for each."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_model, byte_pairs, exact_duplicates, filter_audit, language, manifest, mixture, near_duplicates, passages, pieces, quality, url_rules, vector_search

URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, action)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int) -> Column:
    """True for about one document in ``parts``, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the URL rule that decides about it."""
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), spark.sql(URL_RULES)).drop("url")


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; one in five is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = quality.quality_scores(docs, labels, ~held_out(5))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; one in five is held out from learning."""
    found = language.identify_languages(_table(spark, folder, "documents"), ~held_out(5))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "sure")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    return mixture.mix_sizes(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = vector_search.scaled_vectors(_table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 20 == 0)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    model = pieces.read_model()
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return pieces.decode(encoded, model).select("doc_id", F.size("ids").alias("n_ids"), "ids", "decoded")


def passages_in_several_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that repeats, with the document that has it first."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, on shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language-model score; one in ten is held out from learning."""
    scored = byte_model.score_documents(_table(spark, folder, "documents"), ~held_out(10))
    return scored.withColumn("held_out", held_out(10))


def proven_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its proof against the dataset's manifest.

    One document in five arrives with its text in lower case, and is told apart by the root that its proof then gives.
    """
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    arrived = manifest.row_digest([*map(F.col, columns[:-1]), F.when(held_out(5), lower).otherwise(F.col("text"))])
    proven = manifest.proofs(manifest.build(docs, columns, keep={"arrived": arrived}))
    return proven.withColumn("folded_root", manifest.folded(F.col("arrived"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove of all documents, for every language, order and step."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-pair ids, with digests of the ids and of the bytes that they decode to."""
    vocabulary = byte_pairs.read_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_pairs.encode(docs, vocabulary, packed="packed")
    slim = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"))
    return byte_pairs.decode(slim, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
