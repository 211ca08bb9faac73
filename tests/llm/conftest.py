import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 0 unless rows of (id, text) are given."""

    def build(rows, extra=True):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
        # Names that operators use themselves must not disturb them.
        return frame.selectExpr("*", "'x' as source", "'en' as part", "1 as component", "true as kept") if extra else frame

    return build
