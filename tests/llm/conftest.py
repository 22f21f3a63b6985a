import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or longer rows."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return build
