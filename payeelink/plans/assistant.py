"""Question-answering assistant: route and answer questions from a chat log or a conversation."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline

from payeelink.cluster import checkpoint, run_in_parallel
from payeelink.columns import EMBEDDING
from payeelink.config import DEFAULT, Config
from payeelink.functions.similarity import valid_vector_or_null
from payeelink.learning.meanings import Vectors
from payeelink.learning.router import Router, answered_questions
from payeelink.operators.answering import (
    LlmSqlWriter,
    TemplateSqlWriter,
    answer,
    known_places,
)
from payeelink.operators.conversations import build_exchanges, extract_questions
from payeelink.operators.lookup import Lookup
from payeelink.operators.model_calls import Embedder, Hook, embed, get_stable_hook_name
from payeelink.operators.ordered import top_n_per_group
from payeelink.operators.statements import (
    TableLoaders,
    get_existing_table_loaders,
    get_packed_table_loaders,
)
from payeelink.plans.catalog import DESCRIPTIONS, MESSAGES
from payeelink.plans.chats import get_customer_table_loaders, load_active_messages
from payeelink.plans.customers import CUSTOMERS
from payeelink.sources.inputs import Inputs
from payeelink.sources.stages import Stages, fingerprint
from payeelink.sources.tables import open_output

__all__ = ["route_questions_by_meaning", "answer_chat_questions"]

# Pass as the embedder to read embeddings precomputed by an external model from these two tables.
SUPPLIED = "supplied"
_SUPPLIED_TEXT_COLUMNS = {
    "question_vectors": "query_text",
    "description_vectors": "description_text",
}


def get_router_store(
    inputs: Inputs, output: str | None, embedder: Embedder | str | None
) -> Stages:
    """Return the router's store, which stays valid until the descriptions or embedder change."""
    input_fingerprint = fingerprint(
        get_stable_hook_name(embedder), [inputs.table(DESCRIPTIONS)]
    )
    return Stages(open_output(inputs.spark, output), input_fingerprint)


def _get_vector_provider(
    inputs: Inputs, embedder: Embedder | str | None
) -> Vectors | None:
    def get_embeddings(texts_df: DataFrame) -> DataFrame:
        if embedder == SUPPLIED:
            vector_dfs = (
                inputs.table(name)[text_col, EMBEDDING]
                for name, text_col in _SUPPLIED_TEXT_COLUMNS.items()
            )
            supplied_df = reduce(DataFrame.union, vector_dfs).toDF("text", EMBEDDING)
            embeddings_df = supplied_df.join(
                texts_df, "text", "left_semi"
            ).dropDuplicates(["text"])
        else:
            responses = embed(texts_df, "text", embedder, inputs.config.calls)
            embeddings_df = inputs.failures.admit(responses, "embedder")
        valid_embedding = valid_vector_or_null(col(EMBEDDING), inputs.config.dimensions)
        return embeddings_df.withColumn(EMBEDDING, valid_embedding).dropna()

    return get_embeddings if embedder else None


def _train_router(inputs: Inputs, vector_provider: Vectors | None) -> Router:
    descriptions_df = inputs.table(DESCRIPTIONS)
    return Router.fit(
        answered_questions(load_active_messages(inputs), descriptions_df),
        descriptions_df,
        vector_provider,
    )


class Assistant:
    """Answers chat turns using the router and known places stored in ``output``.

    Missing artifacts are built on initialization. The chat log is not read after that.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str | None,
        model: Hook | None = None,
        embedder: Embedder | str | None = None,
        attempts: int = 2,
        rows_table: str | None = None,
    ):
        self.inputs = inputs
        self.model = model
        self.attempts = attempts
        store = get_router_store(inputs, output, embedder)
        vector_provider = _get_vector_provider(inputs, embedder)

        def load_or_train_router() -> Router:
            return Router.open(store, vector_provider) or _train_router(
                inputs, vector_provider
            ).saved(store)

        def build_place_lookup() -> Lookup:
            customers_df = inputs.table(CUSTOMERS)
            stages = store.with_also(None, [customers_df])
            places_df = stages.ensure(
                "known_places", partial(known_places, customers_df)
            )
            return Lookup.of(places_df, "place")

        def get_table_loaders() -> TableLoaders:
            descriptions_df = inputs.table(DESCRIPTIONS)
            packed_loaders = (
                get_packed_table_loaders(inputs.table(rows_table), descriptions_df)
                if rows_table
                else {}
            )
            return (
                packed_loaders
                | get_existing_table_loaders(descriptions_df)
                | get_customer_table_loaders(inputs)
            )

        components = run_in_parallel(
            inputs.spark, [load_or_train_router, build_place_lookup, get_table_loaders]
        )
        self.router, self.places, self.tables = components

    def reply(self, questions_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Answer the given turns. ``history_df`` holds all their sessions' turns and answers so far."""
        if self.model:
            create_writer = partial(
                LlmSqlWriter, history_df, self.model, self.inputs.failures
            )
        else:
            create_writer = partial(TemplateSqlWriter.of, history_df, self.places)
        compute_routes = partial(
            self.router.route, questions_df.select("question"), self.attempts
        )
        routes, writer = run_in_parallel(
            self.inputs.spark, [compute_routes, create_writer]
        )
        columns = "message_id", "session_id", "turn", "question", "routes"
        routed_df = routes.attach(questions_df).select(*columns)
        return answer(routed_df, writer, self.tables, self.attempts)

    def converse(self, turns_df: DataFrame) -> DataFrame:
        """Answer turns with a null ``answer`` in order, so the model sees its earlier answers.

        Each iteration processes the next turn of every session. Templates do not depend on earlier
        answers, so they process all turns in one pass.
        """
        is_unanswered = col("answer").isNull()
        if not self.model:
            return self.reply(turns_df.filter(is_unanswered), turns_df)
        reply_dfs = []
        while not reply_dfs or not turns_df.filter(is_unanswered).isEmpty():
            next_turns_df = top_n_per_group(
                turns_df.filter(is_unanswered), ["session_id"], ["turn"], 1
            )
            reply_dfs.append(checkpoint(self.reply(next_turns_df, turns_df)))
            new_answers_df = reply_dfs[-1].select(
                "message_id", col("answer").alias("given")
            )
            turns_df = turns_df.join(new_answers_df, "message_id", "left")
            turns_df = turns_df.withColumn("answer", coalesce("answer", "given"))
            turns_df = checkpoint(turns_df.drop("given"))
        return reduce(DataFrame.union, reply_dfs)


def route_questions_by_meaning(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    embedder: Embedder | str | None = None,
    k: int = 2,
) -> DataFrame:
    """Route each question to its most likely tables and the business rule it refers to, if any.

    The router is trained on logged questions and the SQL that answered them, so previously seen
    paraphrases resolve to their table and rule. With an ``embedder`` (or 'supplied' for precomputed
    embeddings), unseen paraphrases are matched too, even if the log is empty. The router is always
    retrained and, if ``output`` is set, saved there for ``answer_chat_questions`` to load.
    """
    inputs = Inputs(spark, data, config)
    router = _train_router(inputs, _get_vector_provider(inputs, embedder))
    if output:
        router = router.saved(get_router_store(inputs, output, embedder))
    questions_df = checkpoint(extract_questions(inputs.table(MESSAGES)))
    routed_df = router.route(questions_df.select("question"), k).attach(questions_df)
    return routed_df.select("message_id", inline("routes")).drop(
        "table_words", "rule_words"
    )


def answer_chat_questions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    config: Config = DEFAULT,
    model: Hook | None = None,
    embedder: Embedder | str | None = None,
    attempts: int = 2,
    conversation: Sequence[str] = (),
    rows_table: str | None = None,
) -> DataFrame:
    """Answer each user message: route it, generate and execute SQL, and retry on unknown tables.

    ``model`` generates SQL from rows with a ``prompt``. Without a model, templates generate SQL for
    counts, sums and lists, and any message they cannot fully parse is marked 'not_understood'.
    Statements may read the customer table and any described table that exists in the session's
    catalogs or is packed into ``rows_table`` under its ``table_name``. No table is modified.

    If ``conversation`` is given, its messages are answered instead of the logged ones. The router
    is loaded from ``output`` if present; otherwise it is trained on the log and saved there.
    """
    inputs = Inputs(spark, data, config)
    turns_df = (
        _create_chat_session(spark, conversation)
        if conversation
        else build_exchanges(load_active_messages(inputs))
    )
    create_assistant = partial(
        Assistant, inputs, output, model, embedder, attempts, rows_table
    )
    assistant, turns_df = run_in_parallel(
        spark, [create_assistant, partial(checkpoint, turns_df)]
    )
    return (
        assistant.converse(turns_df)
        if conversation
        else assistant.reply(turns_df, turns_df)
    )


def _create_chat_session(spark: SparkSession, messages: Sequence[str]) -> DataFrame:
    """Create a single session of unanswered turns from the user's messages."""
    if isinstance(messages, str):
        raise ValueError("a conversation is a list of messages, not a single text")
    turns = [(turn, 0, turn, text, None) for turn, text in enumerate(messages, start=1)]
    schema = (
        "message_id long, session_id long, turn int, question string, answer string"
    )
    return spark.createDataFrame(turns, schema).repartition(1)
