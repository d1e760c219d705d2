"""Language identification by compression: the language whose text helps most to compress a document.

Each language has a zstandard dictionary of raw sample text.  A document is compressed in pieces with every dictionary,
so that each piece can only lean on the dictionary and itself, and the smallest total size wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm import textbytes

#: Bounds of the sample: documents for each language, characters of each document, and languages.
SAMPLE_DOCUMENTS = 256
SAMPLE_CHARS = 1024
MOST_LANGUAGES = 512
#: All languages with enough text have dictionaries of this size, so that none wins by knowing more.
DICTIONARY_BYTES = 64 << 10
#: Bytes compressed at once, and the least relative lead of the best language over the second.
PIECE_BYTES = 2048
LEAST_MARGIN = 0.01

UNKNOWN = "und"


def compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """A compressor that looks well for matches of four bytes or more in ``sample``."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=2, min_match=4, target_length=8,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False,
    )
    known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def letters_of(text: Column) -> Column:
    """The text's letters in lower case, with one blank for everything between them."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " ")


def sample_texts(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each language: at most ``documents`` excerpts of ``size`` characters, drawn by a hash of ``doc_id``.

    Languages with more documents come first.  Only this sample reaches the driver.  Languages of more rows get a smaller share of them, so that about twice the
    documents needed are read.
    """
    rows = docs.where("lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["count"] for r in docs.where("lang IS NOT NULL").groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    if not counts:
        return {}
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, int(min(1.0, (2 * documents + 16) / n) * (1 << 30))).otherwise(share)
    drawn = rows.where(order < share).select("lang", order.alias("order"), "doc_id", letters_of(F.left("text", F.lit(size))).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(drawn, key=lambda r: (r["order"], r["doc_id"], r["text"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    return {lang: " ".join(texts[lang][:documents]).encode()[:DICTIONARY_BYTES] for lang in sorted(texts, key=lambda lang: (-counts[lang], lang))}


def compressed_sizes(data: np.ndarray, bounds: np.ndarray, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Total compressed size of each row's pieces, for each compressor."""
    out, text = np.zeros((len(bounds) - 1, len(compressors))), memoryview(data.tobytes())
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for at in range(start, end, PIECE_BYTES):
            piece = text[at : min(at + PIECE_BYTES, end)]
            for j, c in enumerate(compressors):
                out[i, j] += len(c.compress(piece))
    return out


def languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Each document's language: ``doc_id``, ``lang_pred``, ``score`` and ``sure``, one row for each row of ``docs``.

    ``score`` is the share of the best language in weights that halve with each percent of size above the smallest; a
    lead below ``LEAST_MARGIN`` isn't ``sure``.  Null texts, and texts without a letter, are ``und`` with score 0, as are
    all texts if ``samples`` is empty.  Ties go to the first language of ``samples``.  Only the text is looked at.
    """
    names = np.array(list(samples), dtype=object)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [compressor(samples[name]) for name in names]
        for batch in batches:
            for first, last, data, bounds in textbytes.chunks(batch.column("text")):
                sizes = compressed_sizes(data, bounds, compressors)
                best = sizes.argmin(1)
                over = sizes / np.maximum(sizes.min(1, keepdims=True), 1) - 1
                lead = np.sort(over, 1)[:, 1] if len(names) > 1 else np.ones(len(over))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first), batch.column("letters").slice(first, last - first),
                        pa.array(names[best], pa.string()), pa.array(1 / (0.5 ** (100 * over)).sum(1)), pa.array(lead >= LEAST_MARGIN),
                    ],
                    ["doc_id", "letters", "lang_pred", "score", "sure"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", letters_of(F.col("text")).alias("text")).withColumn("letters", F.trim("text") != "")
    if not samples:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    found = texts.mapInArrow(classify, f"doc_id {doc_id}, letters boolean, lang_pred string, score double, sure boolean")
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"), (F.col("letters") & F.col("sure")).alias("sure"),
    )


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``languages`` of ``docs``, learnt from the ``lang`` of documents for which ``learn_from`` holds."""
    return languages(docs, sample_texts(docs.where(learn_from)))
