"""Small made-up corpora with odd rows: nulls, empty and long texts, repeated rows, clashing column names."""

DOC_SCHEMA = "doc_id long, text string, lang string, source string, row int, key string, doc int"
STORY = " ".join(f"word{k} runs over hill{k % 7}," for k in range(120))


def documents(spark, rows=None):
    rows = [
        (1, STORY, "en", "a"), (2, STORY, "en", "b"), (3, STORY + " the end", "en", "a"), (4, None, None, None), (5, "", "de", "a"),
        (6, "Ein  kurzer\nText, mit Ä und ß.", "de", None), (6, "Ein  kurzer\nText, mit Ä und ß.", "de", None), (None, "no number", "en", "b"),
        (8, "long " * 30000, "en", "b"), (9, "one", None, "c"), (10, "ONE", "en", "c"), (6, "another text with the same number", "en", "a"),
    ] if rows is None else rows
    return spark.createDataFrame([(*r, 1, "k", 2) for r in rows], DOC_SCHEMA)


def empty(spark):
    return documents(spark, [])
