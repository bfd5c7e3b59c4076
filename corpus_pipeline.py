"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the remaining documents, and the location of the label and
benchmark tables. Every stage except the last filters the documents and preserves their schema.
See the operators in ``payeelink.llm`` for how null or empty text, duplicate rows and empty inputs
are handled.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from payeelink.cluster import build_session
from payeelink.llm.bpe import BpeTokenizer, tokenizer_file
from payeelink.llm.decontamination import decontaminate
from payeelink.llm.frames import stored
from payeelink.llm.quality import drop_low_quality
from payeelink.llm.queries import (
    VOCABULARY,
    open_corpus,
    train_quality_ranker,
    train_toxicity_model,
)
from payeelink.llm.simhash import drop_near_duplicates
from payeelink.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labelled documents."""
    return drop_toxic(docs, train_toxicity_model(open_corpus(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as low quality by a ranker trained on the labelled documents."""
    return drop_low_quality(docs, train_quality_ranker(open_corpus(spark, sf_dir)))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return decontaminate(docs, open_corpus(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    tokenizer = BpeTokenizer.for_corpus(docs, tokenizer_file(VOCABULARY))
    encoded_df = docs.select("doc_id", tokenizer.encode().alias("token_ids"))
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the checkpoint directory."""
    docs = open_corpus(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="a folder of tables, or catalog:<schema>")
    parser.add_argument("output", help="a new folder for the token ids")
    given = parser.parse_args()
    run(build_session(), given.tables).write.parquet(given.output)
