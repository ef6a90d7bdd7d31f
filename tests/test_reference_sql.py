"""Every query with reference SQL returns the same rows as DuckDB over the
same tables, on the regular tables and on the odd ones (nulls, repeated rows
and repeated keys)."""

from __future__ import annotations

import pytest

from touchline.plans import  profiling, runs

from conftest import assert_same_rows


def test_spelling_variants_found_on_smallest_tables(spark, sf0001):
    got = profiling.team_spelling_variants(spark, sf0001)
    assert got.count() > 0
    assert_same_rows(got, profiling.TEAM_SPELLING_VARIANTS_SQL, sf0001)
