"""Tests for entity table reports, using synthetic documents and hand-computed expected results."""

import pytest

from coursemill.plans.documents import dictionary, entities
from coursemill.sources.store import Table


def test_data_dictionary_matches_table_columns(spark):
    tables = entities.create_empty_tables(spark)
    assert all(
        set(tables[name].columns) == set(columns)
        for name, columns in dictionary.COLUMNS.items()
    )
