"""Queries without a single SQL statement: iterative ranks, sketches,
approximate similarity and title normalisation, checked against brute-force
computations in Python and against their stated error bounds."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from compare import rows_of_sql
from strata.plans import analytics
from strata.plans import sqltext as Q

FOLDED = Q.folded_entries("true")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_name_themes_equal_python_normalisation(spark, base):
    from strata.plans import maintain
    names = rows_of_sql(base, "SELECT playlist_id, playlist_name FROM ("
                        + maintain.PLAYLIST_STATE_WITH_FIXES_SQL + ") "
                        "WHERE playlist_id IS NOT NULL AND playlist_name IS NOT NULL")
    want = Counter()
    for _, name in names:
        t = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower()).strip()
        if t:
            want[t] += 1
    got = {r.theme: r.playlists for r in analytics.playlist_name_themes(spark, base).collect()}
    assert got == dict(want)
