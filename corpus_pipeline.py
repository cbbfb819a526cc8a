"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the source directory.
All but the last return only the columns of the ``documents`` table. Every stage accepts
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.llm import recipe
from tellerline.llm.bpe import encode_documents
from tellerline.llm.frames import stage
from tellerline.llm.jaccard_join import drop_near_duplicates
from tellerline.llm.language_id import identify_languages, train_language_profiles
from tellerline.llm.line_dedup import remove_repeated_lines
from tellerline.llm.mixing import mix_sources
from tellerline.llm.queries import read_documents
from tellerline.scale.scratch import temporary_pins

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents, then predict each document's language.

    Drops documents whose text is null, has no letters, or matches no profile with confidence.
    Documents in the training sample (a few megabytes) tend to keep their labels, even wrong ones.
    """
    docs = docs.select(*COLUMNS)
    predictions = identify_languages(docs, train_language_profiles(docs))
    filtered = predictions.filter(F.col("score") >= recipe.MIN_LANGUAGE_SCORE)
    return filtered.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier three-line spans, and drop documents left blank as a result."""
    cleaned = remove_repeated_lines(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the recipe's weights, with one row per use of a document.

    A null language or source forms its own group. Documents without words are never selected.
    """
    docs = docs.select(*COLUMNS)
    levels = recipe.mixing_levels()
    mixed = mix_sources(
        docs, levels, share=recipe.MIX_SHARE, max_epochs=recipe.MAX_EPOCHS
    )
    return mixed.select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with a digest of the decoded text for verification."""
    encoded = encode_documents(
        docs.select(*COLUMNS), recipe.load_tokenizer(), decode=True
    )
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", digest)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and deleted once the next completes.
    """
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, transform in STAGES:
        with temporary_pins() as retain:
            checkpoint = retain(stage(transform(spark, docs, sf_dir)))
        if previous:
            previous.release()
        docs, previous = checkpoint.frame, checkpoint
    return docs
