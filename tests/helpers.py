"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.edition import Edition
from linkloom.operators.columns import apply_text_steps
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.sources.tables import SCHEMAS
from tests.odd_rows import ONTOLOGY, iri

EDITION = Edition("pt", "dbpedia.example")


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(rows):
    """Return a Counter of row tuples, with floats rounded to nine significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def evaluate_on_text(spark, column_fn, text):
    return (
        make_df(spark, "text string", [(text,)])
        .select(column_fn(col("text")))
        .first()[0]
    )


def apply_steps(spark, steps, texts):
    """Apply the steps to each text and return a mapping from input text to result."""
    df = make_df(spark, "source string, text string", [(text, text) for text in texts])
    return dict(apply_text_steps(df, "text", steps).collect())


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_matches_sql(df, connection, query):
    expected = connection.sql(query)
    assert df.columns == expected.columns
    expected = to_multiset(expected.fetchall())
    assert expected, "the comparison needs rows"
    assert to_multiset(df) == expected


def read_output_text(folder):
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(str(folder)).glob("part*"))
    )


def read_output_lines(folder):
    return read_output_text(folder).split("\n")[:-1]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def type_line(title, class_name):
    return f"<{iri(title)}> <http://rdf.example/syntax#type> <{ONTOLOGY}{class_name}> ."


def edge_line(source, target):
    return f"<{iri(source)}> <{ONTOLOGY}leadsTo> <{iri(target)}> ."


def address_line(title):
    return f"<{iri(title)}> <http://foaf.example/terms/isPrimaryTopicOf> <http://pt.wiki.example/page> ."


def make_knowledge_base(spark, **files):
    return KnowledgeBase(
        lambda name: make_df(
            spark, "line string", [(line,) for line in files.get(name, [])]
        )
    )
