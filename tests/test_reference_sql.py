"""Every job with a reference SQL statement gives the same rows as DuckDB at sf0.01."""

import pytest

from tests.oracle import assert_same
from textloom.plans import  lines, words


def test_document_word_counts_match_reference_sql(spark, sf001):
    from textloom.plans import documents

    assert_same(documents.document_word_counts(spark, sf001), documents.DOCUMENT_WORD_COUNTS_SQL, sf001)
