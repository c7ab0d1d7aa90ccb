"""From raw documents to token ids: language, near copies, benchmark passages, secrets and encoding, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the folder of the other tables. All
stages but the last return documents with their columns as they came. A row may hold nulls or repeat, and further
columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, decontamination, language_id, secret_scan, simhash
from cardlake.llm.tables import read_text_table, settle

SHINGLE_WORDS, MOST_BITS = 3, 3


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct, so that columns made along the way can't clash with its own."""
    return docs.select(F.struct("*").alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in which no language can be recognised: null texts and texts without letters.

    When no document names its language, there is none to compare with, and all texts with letters stay.
    """
    identifier = language_id.LanguageIdentifier(language_id.learn_profiles(docs))
    text = F.col("row.text")
    recognised = identifier.column(text)["language"] != language_id.UNDETERMINED if identifier.languages else language_id.has_letter(text)
    return _rows(docs).filter(recognised).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    found = simhash.near_duplicates(docs, words_per_shingle=SHINGLE_WORDS, most_bits=MOST_BITS)
    named = found.filter(found["doc_id"].eqNullSafe(found["component_id"]))
    kept = named.groupBy("component", "component_id").agg(F.min("fingerprint").alias("kept_print"))
    rows = _rows(docs).withColumns({"id": F.col("row.doc_id"), "print": simhash.simhash(F.col("row.text"), SHINGLE_WORDS)})
    joined = rows.join(kept, rows["id"].eqNullSafe(kept["component_id"]) & (rows["print"] == kept["kept_print"]), "left_semi")
    return joined.dropDuplicates(["id", "print"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    rows = _rows(docs).withColumn("text", F.col("row.text"))
    found = decontamination.find_passages(rows, read_text_table(spark, source_dir, "benchmark"))
    return found.filter(~decontamination.is_contaminated(F.col("matches"))).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Masks credentials in the texts and keeps every document; n_chars follows the new text."""
    text = secret_scan.mask_secrets(F.col("text"), secret_scan.find_secrets(F.col("text")))
    masked = docs.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document, and whether decoding them gives its text back."""
    codec = bpe.BpeColumns(spark, bpe.vocabulary_path())
    rows = docs.select("doc_id", "lang", "source", codec.encode_checked(F.col("text")).alias("coded"))
    return rows.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), "coded.ids", "coded.round_trip")


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; what each stage keeps is written before the next one reads it."""
    docs = read_text_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, source_dir), "corpus-pipeline")
    return docs
