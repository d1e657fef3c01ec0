from __future__ import annotations

import pytest

#: Made-up texts with the odd cases every operator must take: NULL, empty, blank, one word, long, repeated.
ODD_TEXTS = [None, "", " \n\t ", "word", "The same text " * 3000, "naïve café – 漢字 🙂\x1c\x85\r\n  end  ", "word"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, a repeated row, NULL columns and columns whose names clash with operators' own."""
    rows = [(i, t, None if i % 2 else "src", "en", i, "x", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, source string, lang string, "
                                                   "n long, band string, size int")
