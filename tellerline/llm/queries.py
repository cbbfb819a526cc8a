"""Queries that run each operator on a full table in ``source``, using the ``recipe`` settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet`` in the ``source`` directory.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.llm import recipe
from tellerline.llm.bpe import encode_documents
from tellerline.llm.exact_dedup import find_exact_duplicates
from tellerline.llm.frames import words
from tellerline.llm.hamming_search import find_nearest_codes, binary_quantize
from tellerline.llm.jaccard_join import similarity_groups
from tellerline.llm.language_id import identify_languages, train_language_profiles
from tellerline.llm.language_model import score_documents
from tellerline.llm.line_dedup import remove_repeated_lines
from tellerline.llm.mixing import mix_sources
from tellerline.llm.substring_dedup import remove_repeated_passages
from tellerline.llm.url_filter import apply_url_rules


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by its URL. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        spark.read.parquet(f"{source}/pages.parquet"), recipe.url_rules(spark)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen three-line spans and count the lines removed per document."""
    cleaned = remove_repeated_lines(read_documents(spark, source))
    return cleaned.select(
        "doc_id", "text", "n_removed", F.size("removed").alias("n_spans")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a trigram model trained with one of seven folds held out."""
    return score_documents(read_documents(spark, source), held_out=_assign_fold(7) == 2)


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in duplicate 35-word passages and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, source))
    return cleaned.select("doc_id", "n_removed", words("text").alias("kept")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles trained with one of five folds held out."""
    docs = read_documents(spark, source).withColumn("held_out", _assign_fold(5) == 0)
    profiles = train_language_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build the training mix, with one row and token count per sampled document and epoch."""
    docs = read_documents(spark, source)
    levels = recipe.mixing_levels()
    mixed = mix_sources(
        docs, levels, share=recipe.MIX_SHARE, max_epochs=recipe.MAX_EPOCHS
    )
    domain = levels[0].label.alias("domain")
    return mixed.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_documents(spark, source)
    return encode_documents(
        docs, recipe.load_tokenizer(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical copy of its text, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, source))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity of five-word shingles."""
    return similarity_groups(read_documents(spark, source))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by sign-bit Hamming distance."""
    embeddings = spark.read.parquet(f"{source}/embeddings.parquet")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), k=10)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/documents.parquet")


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for a query. It expects views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, or -1 if the id is null."""
    return F.nvl(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
