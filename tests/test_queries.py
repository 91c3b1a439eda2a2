"""Compare each query that has a SQL equivalent with that SQL, on a snapshot containing edge-case rows."""

import pytest

from linkloom.queries import (
    annotation,
    annotation_sql,
    corpus,
    corpus_sql,
    knowledge,
    knowledge_sql,
    markup,
    markup_sql,
    names,
    names_sql,
    updates,
    updates_sql,
)
from linkloom.queries.snapshot import build_filtered_plan
from tests.helpers import assert_matches_sql

MODULES = {
    annotation: annotation_sql,
    corpus: corpus_sql,
    knowledge: knowledge_sql,
    markup: markup_sql,
    names: names_sql,
    updates: updates_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql(spark, snapshot, duck, query, statement):
    assert_matches_sql(query(spark, snapshot), duck, statement)


def test_gazetteer_matches_sql(spark, snapshot, duck):
    assert_matches_sql(
        build_filtered_plan(spark, snapshot).gazetteer, duck, names_sql.GAZETTEER
    )
