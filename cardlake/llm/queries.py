"""Queries over whole text tables; each takes the session and the folder of the tables and returns one row a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, decontamination, hard_negatives, jaccard_join, language_id, language_model, lexical_search
from cardlake.llm import quality_rules, secret_scan, simhash, token_counts, toxicity
from cardlake.llm.tables import fold, read_text_table, settle
from cardlake.session import run_folder


def _listed(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _number_of(findings: str, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the plain ones, and all spans, encoded ones included."""
    docs = read_text_table(spark, source_dir, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    found = found.select("doc_id", "found", F.filter("found", lambda f: f["layer"] == "").alias("plain"))
    counts = [_number_of("plain", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    digest = F.sha2(_listed(F.col("plain")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("found")).alias("spans"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, which items, and whether that spoils it."""
    docs = read_text_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_text_table(spark, source_dir, "benchmark"))
    matches = F.col("matches")
    return found.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        F.size(matches["words"]).cast("long").alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(matches["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(matches).alias("contaminated"),
    )


def token_ids_round_trip(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Each document encoded with a byte-pair vocabulary and decoded again, as counts and digests of both."""
    codec = bpe.BpeColumns(spark, vocabulary or bpe.vocabulary_path())
    docs = read_text_table(spark, source_dir, "documents")
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_text_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    identifier = language_id.LanguageIdentifier(language_id.learn_profiles(docs.filter(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identifier.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_text_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of distinct three-word shingles in each document and the smallest id among documents that share nine tenths of them."""
    return jaccard_join.similar_documents(read_text_table(spark, source_dir, "documents"))


def benchmark_item_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = lexical_search.build_index(read_text_table(spark, source_dir, "documents"))
    return lexical_search.search(index, read_text_table(spark, source_dir, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth vector and its nearest ones of the same label, those of other labels that come almost as near.

    One vector in seven gets the next label first, so that close vectors of different labels occur.
    """
    vectors = read_text_table(spark, source_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), is_anchor=lambda i: i % 100 == 0)


#: Score from which a document counts as toxic.
TOXIC = 0.7


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_text_table(spark, source_dir, "documents")
    labels = read_text_table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.ToxicityModel(docs.filter(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of each document by a language model learned from nine tenths; the rest is held out."""
    docs = read_text_table(spark, source_dir, "documents")
    scores = language_model.score_texts(docs, "doc_id", "text", fold(F.col("doc_id"), 10) == 0)
    return scores.withColumn("held_out", fold(F.col("doc_id"), 10) == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept: by fixed limits first, then by rules learned from labels."""
    stats = settle(quality_rules.text_statistics(read_text_table(spark, source_dir, "documents")), "quality-rules")
    labels = read_text_table(spark, source_dir, "labels").select("doc_id", "quality")
    rule = quality_rules.decide(quality_rules.learn_rules(stats.join(labels, "doc_id")))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule"),
    )


def token_totals(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    One batch inserts all documents, a second one deletes those that labels mark as toxic; both sides are reported.
    """
    path = vocabulary or bpe.vocabulary_path()
    codec, version = bpe.BpeColumns(spark, path), path.rsplit("/", 1)[-1]
    docs = read_text_table(spark, source_dir, "documents")
    counted = settle(docs.select("doc_id", "source", "lang", F.size(codec.encode(F.col("text"))).alias("n")), "token-counts")
    toxic = read_text_table(spark, source_dir, "labels").filter("toxic = 1").select("doc_id")
    totals = token_counts.TokenTotals(spark, run_folder(spark, "token-counts"))
    totals.commit("all documents", token_counts.changes(counted, version, after=F.col("n")))
    totals.commit("without toxic ones", token_counts.changes(counted.join(toxic, "doc_id", "left_semi"), version, before=F.col("n")))
    return totals.totals()
