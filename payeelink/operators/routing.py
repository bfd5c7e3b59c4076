"""Route questions to the tables with the most similar descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from payeelink.columns import FEATURES
from payeelink.functions.similarity import trigrams
from payeelink.search.texts import TrigramIndex, with_trigrams


def searchable_descriptions(descriptions: DataFrame) -> DataFrame:
    """Add trigrams of the purpose and business rules to descriptions or their change records."""
    return with_trigrams(
        descriptions, concat_ws(" ", "table_purpose", "business_rules")
    )


def find_closest_tables(questions: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Add the top ``k`` description ``hits`` to each row. ``question`` values must be distinct."""
    index = TrigramIndex(corpus.select("table_name", "business_rules", FEATURES), k)
    return index.search(questions, "question", trigrams("question"))
