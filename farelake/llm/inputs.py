"""Load inputs for the corpus jobs and the pipeline from a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import bpe, toxicity
from farelake.llm.training import in_fold

# (held-out fold, number of folds) for each model.
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (2, 4)
QUALITY_FOLD = (0, 5)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_vocabulary(tokenizer_file: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return bpe.Vocabulary.load(path)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on two thirds of the labels, holding out the rest to test."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels_df)
