"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from shelfmate.llm.bpe import Vocabulary
from shelfmate.llm.quality import Threshold
from shelfmate.llm.simhash import SimHashOptions
from shelfmate.llm.url_filter import ALLOW, BLOCK, SiteRule

# Source weights at the start and end of training, with means of 1, 2 and 3. The mixture starts
# nearly uniform and gradually shifts towards the higher-weighted sources.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

NEAR_DEDUP_OPTIONS = SimHashOptions(shingle_words=3, max_distance=3, seed=42)

# Texts scoring below this are almost on the decision boundary between two languages.
MIN_LANGUAGE_SCORE = 0.02

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)

# A text that fails any of these thresholds is unusable regardless of language or content type.
BASE_QUALITY_THRESHOLDS = (
    Threshold("too_short", "n_words", low=10),
    Threshold("repetitive", "n_repeat_words", "n_words", high=0.2),
)
QUALITY_THRESHOLDS = (
    *BASE_QUALITY_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", low=2.5, high=12),
    Threshold("symbols", "n_symbols", "n_words", high=0.1),
    Threshold("few_letters", "n_letterless_words", "n_words", high=0.3, from_words=25),
    Threshold("few_stop_words", "n_stop_words", "n_words", low=0.02, from_words=50),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    A path without a URI scheme is treated as local.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    uri = folder if "://" in folder else f"file://{Path(folder).resolve()}"
    return Vocabulary.load(spark, f"{uri}/{RANK_FILE}")
