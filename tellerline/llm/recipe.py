"""Configuration for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.llm.bpe import WordTokenizer
from tellerline.llm.mixing import Level
from tellerline.llm.url_filter import ALLOW, BLOCK

# URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Documents whose top language score is below this threshold are excluded from the corpus.
MIN_LANGUAGE_SCORE = 0.65

# Sources by domain. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedia": ("src8",),
}
DOMAIN_WEIGHTS = {"web": 50, "books": 20, "news": 15, "encyclopedia": 15}
LANGUAGE_WEIGHTS = {"en": 8, "de": 4, "fr": 4, "es": 4}
SOURCE_WEIGHTS = {"src0": 4}

# The mix's token budget as a fraction of the corpus, and the maximum epochs per source.
MIX_SHARE = 0.8
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"


def url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    rule_col = F.explode(F.lit([list(rule) for rule in URL_RULES])).alias("rule")
    rules = spark.range(0, 1, 1, 1).select(rule_col)
    return rules.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")


def mixing_levels() -> list[Level]:
    """Return the weighted mixing hierarchy: domain, then language, then source."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return [
        Level(domain, DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS),
        Level("source", SOURCE_WEIGHTS),
    ]


def load_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return WordTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
