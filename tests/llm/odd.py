"""Rows that every corpus job must take: null, empty, blank and very long texts, copies, and clashing columns."""

ODD_TEXTS = [None, "", " \n\t", "one", "one", "a b", "x" * 50_000, "word " * 20_000, "ΑΣ É İ ſ \x1c \u2028 😀", "- , . !", "0 1.2.3.4 @ = :"]


def odd_documents(spark):
    """(doc_id, text) with columns of common result names beside them."""
    rows = [(i, t, "clash", 1.5, [1]) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, score double, ids array<int>")


def no_documents(spark):
    return odd_documents(spark).filter("false")
