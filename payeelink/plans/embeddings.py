"""Jobs that backfill and cluster the embedding tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    nvl2,
    struct,
    when,
)

from payeelink.cluster import checkpoint, checkpoint_with_count, run_in_parallel
from payeelink.columns import (
    CLEAN,
    EMBEDDING,
    ENTITY_ID,
    ENTITY_NAME,
    FAILED,
    FEATURES,
    RAW,
)
from payeelink.config import DEFAULT, Config
from payeelink.functions.names import keyword, normalized_key
from payeelink.functions.similarity import valid_vector_or_null
from payeelink.functions.text import strip_white_space
from payeelink.learning.vectors import TrigramVectors
from payeelink.operators.changes import apply_changes
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import Embedder, embed
from payeelink.plans.run import Run
from payeelink.search.cells import Cells
from payeelink.search.vectors import with_vector_features
from payeelink.sources.inputs import Inputs
from payeelink.sources.stages import Stages
from payeelink.sources.tables import (
    FolderTableStore,
    TableStore,
    open_output,
    resolve_work_folder,
)

__all__ = ["embed_company_names", "cluster_master_vectors"]

ENTITY_VECTORS = "entity_vectors"
TEXT_VECTORS = "text_vectors"

_OUTPUT_FORMAT_VERSION = "with-origins"


def embed_company_names(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Backfill missing or stale embeddings, write both vector tables, and return the added rows.

    Covers entities that the change feed adds or renames, entities without a valid vector, and
    search texts missing from the vector table. Each distinct text is sent to ``embedder`` once.
    Without an embedder, vectors from the feed are kept, and the rest are estimated by a model
    trained on the supplied vectors so that they share the same embedding space.

    Every stored vector records its ``origin``: supplied, feed, model, estimated or failed. A rerun
    with the same ``output`` only retries failed calls and, if an embedder is given, replaces feed
    and estimated vectors.
    """
    run = Run(spark, data, config)
    outputs = open_output(spark, output)
    valid_vector = valid_vector_or_null(col(EMBEDDING), config.dimensions)
    supplied_vectors = run.inputs.text_vectors()
    master, missing_texts = run_in_parallel(
        spark,
        [
            lambda: _get_updated_master(run.inputs, valid_vector),
            lambda: _find_texts_without_vectors(run),
        ],
    )
    targets = (
        master.filter("due")
        .select(
            lit("entity"),
            ENTITY_ID,
            ENTITY_NAME,
            when(lit(embedder is None), valid_vector),
        )
        .union(
            missing_texts.select(lit("search_text"), lit(None), "query_text", lit(None))
        )
        .toDF("kind", ENTITY_ID, "text", "from_feed")
    )
    reusable_origins = ["model"] if embedder else ["model", "feed", "estimated"]
    targets = checkpoint(_with_stored_embeddings(targets, outputs, reusable_origins))
    reused = targets.filter(col("origin").isNotNull()).drop("from_feed")
    pending = targets.filter(col("origin").isNull()).drop("origin", EMBEDDING)

    texts, text_count = checkpoint_with_count(
        pending.filter(col("from_feed").isNull()).select("text").distinct()
    )
    if embedder:
        embeddings = embed(texts, "text", embedder, config.calls)
    else:
        master_vectors = run.inputs.master(EMBEDDING).select(ENTITY_NAME, valid_vector)
        train_df = (
            supplied_vectors.select("query_text", valid_vector)
            .union(master_vectors)
            .toDF("text", EMBEDDING)
            .dropna()
        )
        estimator = TrigramVectors.fit(
            train_df.filter(lit(text_count > 0)), config.dimensions
        )
        embeddings = estimator.embed(texts).withColumn(FAILED, lit(False))
    origin = when(col("from_feed").isNotNull(), "feed").when(col(FAILED), "failed")
    embedded = Lookup.of(embeddings, "text").attach(pending)
    added = embedded.select(
        "kind",
        ENTITY_ID,
        "text",
        origin.otherwise("model" if embedder else "estimated").alias("origin"),
        coalesce("from_feed", valid_vector).alias(EMBEDDING),
    )

    backfilled = added.unionByName(reused)
    is_entity = col("kind") == "entity"
    supplied_origin = lit("supplied").alias("origin")
    tables = {
        ENTITY_VECTORS: master.filter(~col("due"))
        .select(ENTITY_ID, ENTITY_NAME, EMBEDDING, supplied_origin)
        .union(
            backfilled.filter(is_entity).select(ENTITY_ID, "text", EMBEDDING, "origin")
        ),
        TEXT_VECTORS: supplied_vectors.select(
            "query_text", EMBEDDING, supplied_origin
        ).union(backfilled.filter(~is_entity).select("text", EMBEDDING, "origin")),
    }
    write_table = Stages(outputs, _OUTPUT_FORMAT_VERSION).store
    run_in_parallel(spark, (partial(write_table, *table) for table in tables.items()))
    return added.withColumn("origin", nvl2(EMBEDDING, "origin", lit("failed")))


def _with_stored_embeddings(
    targets: DataFrame, outputs: TableStore, origins: list[str]
) -> DataFrame:
    """Add ``embedding`` and ``origin`` from a previous run, where the origin is in ``origins``."""
    if not all(
        outputs.is_stamped(table, _OUTPUT_FORMAT_VERSION)
        for table in (ENTITY_VECTORS, TEXT_VECTORS)
    ):
        column_types = {EMBEDDING: "array<float>", "origin": "string"}
        return targets.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    entities = outputs.read(ENTITY_VECTORS).withColumnRenamed(ENTITY_NAME, "text")
    texts = outputs.read(TEXT_VECTORS).withColumnRenamed("query_text", "text")
    stored_vectors = entities.unionByName(texts, allowMissingColumns=True)
    # Search texts have a null entity ID; a struct key makes the join null-safe.
    join_key = struct(ENTITY_ID, "text").alias("subject")
    reusable = stored_vectors.filter(col("origin").isin(origins)).select(
        join_key, EMBEDDING, "origin"
    )
    return (
        targets.select("*", join_key).join(reusable, "subject", "left").drop("subject")
    )


def _get_updated_master(inputs: Inputs, valid_vector: Column) -> DataFrame:
    """Apply the change feed to the master and flag entities that need a new vector as ``due``."""
    old_master = inputs.master(EMBEDDING)
    new_master = apply_changes(old_master, inputs.master_changes(EMBEDDING), ENTITY_ID)
    old_names = old_master.select(ENTITY_ID, ENTITY_NAME, lit(True).alias("same_name"))
    needs_vector = (col("same_name").isNull() | valid_vector.isNull()) & (
        strip_white_space(ENTITY_NAME) != ""
    )
    joined = new_master.join(old_names, [ENTITY_ID, ENTITY_NAME], "left")
    return checkpoint(
        joined.select(
            *new_master.columns, coalesce(needs_vector, lit(False)).alias("due")
        )
    )


def _find_texts_without_vectors(run: Run) -> DataFrame:
    """Return the search texts of either resolution job that have no supplied vector."""
    query_text = explode(array(CLEAN, keyword(CLEAN), normalized_key(RAW))).alias(
        "query_text"
    )
    search_texts = (
        run.cleaned.frame.select(query_text).filter(col("query_text") != "").distinct()
    )
    return checkpoint(
        search_texts.join(run.inputs.text_vectors(), "query_text", "left_anti")
    )


def cluster_master_vectors(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    cell_count: int = 16,
    iterations: int = 20,
) -> DataFrame:
    """Cluster master vectors into cells; write the centroids and the vectors partitioned by cell.

    Return each entity's cell, its distance to the cell's centroid, and the cell size.
    """
    outputs = FolderTableStore(spark, resolve_work_folder(spark, output))
    master = Inputs(spark, data, config).master(EMBEDDING).drop(ENTITY_NAME)
    vectors = checkpoint(with_vector_features(master, config.dimensions).dropna())
    fitted_cells = Cells.fit(vectors, cell_count, iterations)
    assignments = checkpoint(
        vectors.withColumn("cell", fitted_cells.nearest(FEATURES, 1)[0])
    )
    cells = Cells.around(assignments)

    cell_vectors = assignments.hint("rebalance", "cell").withColumnRenamed(
        FEATURES, EMBEDDING
    )
    writer = cell_vectors.write.partitionBy("cell").mode("overwrite")
    cell_sizes = assignments.groupBy("cell").agg(count("*").alias("cell_size"))
    *_, with_sizes = run_in_parallel(
        spark,
        [
            lambda: outputs.write("cell_centers", cells.to_frame(spark)),
            lambda: writer.parquet(outputs.locate("cell_vectors")),
            lambda: Lookup.of(cell_sizes, "cell").attach(assignments),
        ],
    )
    distance = cells.distance(FEATURES, "cell").alias("distance")
    return with_sizes.select(ENTITY_ID, "cell", distance, "cell_size")
