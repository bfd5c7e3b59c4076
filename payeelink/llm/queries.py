"""Table-level queries for each corpus operator, taking a Spark session and a data location.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url). Each model
excludes one fold of the documents from training, which is flagged ``held_out`` for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    sort_array,
)

from payeelink.cluster import new_scratch_path
from payeelink.llm.archives import convert_arc, list_archives
from payeelink.llm.batches import configure_arrow_batch_size, encode_utf8
from payeelink.llm.bpe import BpeTokenizer, tokenizer_file
from payeelink.llm.decontamination import find_overlaps
from payeelink.llm.embedding_dedup import group_near_duplicate_vectors
from payeelink.llm.labelled import Fold
from payeelink.llm.lm_scoring import LanguageModel
from payeelink.llm.quality import QualityRanker, score_quality
from payeelink.llm.sharding import write_shuffled_shards
from payeelink.llm.simhash import group_near_duplicates
from payeelink.llm.toxicity import ToxicityModel, score_toxicity
from payeelink.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    classify_urls,
    label_by_lists,
)
from payeelink.sources.tables import TableStore, open_tables

__all__ = [
    "benchmark_overlap",
    "quality_scores",
    "embedding_near_copies",
    "url_verdicts",
    "shuffled_shards",
    "toxicity_scores",
    "converted_archives",
    "token_checksums",
    "language_model_scores",
    "simhash_near_copies",
]

QUALITY_FOLD = Fold(modulus=3, remainder=1)
TOXICITY_FOLD = Fold(modulus=5, remainder=0)
LANGUAGE_FOLD = Fold(modulus=7, remainder=2)
SHARDS = 8
VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    tables = open_corpus(spark, data)
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_overlaps(tables.read("documents"), tables.read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's probability of high quality with a ranker trained on the labels."""
    tables = open_corpus(spark, data)
    return _select_predictions(
        score_quality(tables.read("documents"), train_quality_ranker(tables)),
        QUALITY_FOLD,
    )


def embedding_near_copies(spark: SparkSession, data: str) -> DataFrame:
    """Link and group near-duplicate vectors (cosine similarity >= 0.98) within each label."""
    return group_near_duplicate_vectors(open_corpus(spark, data).read("embeddings"))


def url_verdicts(
    spark: SparkSession, data: str, rules: tuple[Rule, ...] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on the lists."""
    pages = open_corpus(spark, data).read("pages")
    classified = classify_urls(
        pages, UrlClassifier.fit(label_by_lists(pages, rules)), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def shuffled_shards(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return a per-document manifest."""
    documents = open_corpus(spark, data).read("documents")
    output_dir = output or new_scratch_path(spark, "shards")
    return write_shuffled_shards(documents, output_dir, shards, seed).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's toxicity probability with a lexicon learned from the labels."""
    tables = open_corpus(spark, data)
    scored = score_toxicity(tables.read("documents"), train_toxicity_model(tables))
    return _select_predictions(scored, TOXICITY_FOLD)


def converted_archives(
    spark: SparkSession, crawl: str, output: str | None = None, salvage: bool = False
) -> DataFrame:
    """Convert the ARC files in a directory or glob pattern to WARC and return an output manifest."""
    output_dir = output or new_scratch_path(spark, "warc")
    return convert_arc(list_archives(spark, crawl), output_dir, salvage=salvage)


def token_checksums(
    spark: SparkSession, data: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its encoded tokens and decoded text."""
    documents = open_corpus(spark, data).read("documents")
    tokenizer = BpeTokenizer.for_corpus(
        documents, vocabulary or tokenizer_file(VOCABULARY)
    )
    checksums = documents.select("doc_id", tokenizer.checksums().alias("sums"))
    return checksums.select("doc_id", "sums.*")


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log probability under a corpus-trained model and a unigram baseline."""
    documents = open_corpus(spark, data).read("documents")
    scores = LanguageModel.fit(documents.filter(~LANGUAGE_FOLD.holds())).score(
        documents
    )
    return scores.select(
        "doc_id", LANGUAGE_FOLD.holds().alias("held_out"), *scores.columns[1:]
    )


def simhash_near_copies(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(open_corpus(spark, data).read("documents"))
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def open_corpus(spark: SparkSession, location: str) -> TableStore:
    """Configure the session's Arrow batch size for long texts and open the corpus tables."""
    configure_arrow_batch_size(spark)
    return open_tables(spark, location)


def train_quality_ranker(tables: TableStore) -> QualityRanker:
    """Train a ranker on the quality labels, excluding the held-out fold."""
    labels = _training_labels(tables, "quality", QUALITY_FOLD)
    return QualityRanker.from_labels(tables.read("documents"), labels)


def train_toxicity_model(tables: TableStore) -> ToxicityModel:
    """Train a model on the toxicity labels, excluding the held-out fold."""
    labels = _training_labels(tables, "toxic", TOXICITY_FOLD)
    return ToxicityModel.fit(tables.read("documents"), labels)


def _training_labels(tables: TableStore, label: str, held_out: Fold) -> DataFrame:
    labels = tables.read("labels").filter(~held_out.holds())
    return labels.select("doc_id", col(label).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Fold) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.holds().alias("held_out"), "score", predicted
    )
