"""Small document tables for the tests."""

DOCS = "doc_id long, text string, lang string, source string, part string, n int, symbol string, length string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang), with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, "s", "x", 1, "y", "z") for i, t, lang in rows], DOCS)
