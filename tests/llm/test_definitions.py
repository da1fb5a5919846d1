"""Compare reports that are fully expressible in SQL with their SQL definitions."""

import duckdb
import pytest

from postflow.llm import queries
from postflow.sources.dataset import table_path
from postflow.sql_definitions import load_sql_statements
from tests.comparing import assert_results_equal
from tests.llm.texts import EDGE_CASE_TEXTS, read_rows, write_corpus

SQL_DEFINITIONS = load_sql_statements("postflow.llm")


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_report_matches_sql_definition(spark, sample_dir, tmp_path, name):
    edge_case_docs = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    sample_docs = read_rows(sample_dir)
    corpus_dir = write_corpus(
        tmp_path, documents=sample_docs + edge_case_docs + sample_docs[:3]
    )
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        connection.read_parquet(table_path(corpus_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(SQL_DEFINITIONS[name]).to_arrow_table()
    assert_results_equal(getattr(queries, name)(spark, corpus_dir), expected)
