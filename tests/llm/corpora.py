"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": dict(doc_id=pa.int64(), text=pa.string(), source=pa.string()),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "embeddings": dict(
        vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    ),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
}

# Column names that operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "count row key found stays label word features suffix component a.b c`d".split()
)

_SYLLABLES = "ka lo mi ne ru sa ti vo be da fu gé ho ju pe".split()
_WORDS = [*_SYLLABLES, *(a + b for a in _SYLLABLES for b in _SYLLABLES)]
_WORDS += [word + suffix for word in _WORDS[15:] for suffix in _SYLLABLES]
_FREQUENCIES = [1 / rank for rank in range(3, len(_WORDS) + 3)]


def generate_text(seed, num_words=120):
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    sampled_words = random.Random(seed).choices(_WORDS, _FREQUENCIES, k=num_words)
    return " ".join(
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "Two WORDS",
    "ÉCOLE École école\xa0non-breaking ΟΔΟΣ İstanbul 中文 🙂 \x00 \x1f\x85",
    "same " * 3000,
    "x" * 30_000,
    generate_text("very long", 40_000),
]
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS, start=-4),
    *[(50, generate_text("repeated row"))] * 3,
    (51, generate_text("one id")),
    (51, generate_text("two texts")),
    (None, generate_text("no id")),
]


def write_corpus(data_dir, **tables):
    """Write every corpus table to Parquet from row tuples. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def create_table_df(spark, table, rows, num_columns=None):
    """Create a DataFrame with a table's first ``num_columns`` columns, in up to three partitions."""
    columns = dict(list(SCHEMAS[table].items())[:num_columns])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def create_documents_df(spark, rows, clashing=False):
    """Create a ``doc_id``, ``text`` DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing``."""
    documents = create_table_df(spark, "documents", rows, 2)
    return documents.withColumns(
        {name: documents.doc_id for name in CONFLICTING_COLUMNS if clashing}
    )


def read_table_rows(data_dir, table, *columns):
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(sql, data_dir):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return row tuples."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(sql).fetchall()


def find_connected_components(ids, edges):
    """Return the smallest id in each node's connected component. Edges are pairs of indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        min((ids[m] for m in component if ids[m] is not None), default=None)
        for component in components
    ]
