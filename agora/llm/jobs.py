"""Corpus jobs over a snapshot folder: each applies one operator to its whole table.

The operators return spans, texts, scores or pieces; the jobs add the counts and
digests by which two runs or two systems can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (attention, bpe, licenses, neighbours, packing, quality, repeats, reversed_search, secrets,
                       simhash, templates, toxicity)
from agora.llm.words import read_documents


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credential parts of every document, as ``kind:start:end`` lists, with counts of the strong kinds."""
    docs = read_documents(spark, folder)
    found = secrets.spans_by_document(docs.select("doc_id"), secrets.scan(docs))
    spans = F.col("_spans")

    def listed(items):
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[of_kind(k) for k in base],
        F.sha2(listed(F.filter(spans, lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes all rules."""
    return quality.judge(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines", "failed_rules")


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_recurring_lines(read_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.decode(bpe.encode(read_documents(spark, folder))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.groups(read_documents(spark, folder), shingle=4, radius=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. One fifth of the ids is held out from learning."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document after passages of 20 repeated words are removed."""
    return repeats.remove(read_documents(spark, folder), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by word frequency and by the attention model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = attention.score(read_documents(spark, folder), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that fit the words of each benchmark item best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return reversed_search.search(read_documents(spark, folder), items, k=10)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or carries."""
    return licenses.summary(licenses.scan(read_documents(spark, folder)))
