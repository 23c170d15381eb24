"""Small document tables, made up for the tests, with the rows that break careless code."""

WORDS = ("river stone market window garden paper silver morning engine forest bridge candle winter harbour "
         "letter mountain orange pencil quiet rabbit summer table uncle village whistle yellow zebra").split()


def prose(seed: int, n: int = 80) -> str:
    """``n`` words in an order that depends on the seed."""
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 2) + i * i * (seed + 1)) % len(WORDS)] for i in range(n))


#: Nulls in every column, empty and very long texts, repeated rows and ids, and white space alone.
ODD_TEXTS = [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, " \n\t "), (None, prose(2)), (None, None),
             (5, prose(3, 30_000)), (6, "x" * 60_000), (7, "é 日本 😀 \u0000 end"), (1, prose(4))]


def documents(spark, rows=None):
    """Rows as documents, with extra columns whose names operators may use themselves."""
    rows = ODD_TEXTS if rows is None else rows
    return spark.createDataFrame(
        [(i, t, None if k % 4 == 3 else "en", None if k % 3 == 2 else "site", 0, "extra", k) for k, (i, t) in enumerate(rows)],
        "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, `a.b` int")
