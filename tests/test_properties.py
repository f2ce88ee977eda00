"""Properties: results do not depend on partitioning; unnest undoes nest; date parsers agree."""

from __future__ import annotations

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F
from meteoframe.operators.rollup import rollup_daily
from meteoframe.sources.tables import read_table
from tests.reference import normalized


def sorted_rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_rollup_does_not_depend_on_partitioning(spark, odd_tables):
    obs = read_table(spark, odd_tables, "subdaily_obs")
    meta = read_table(spark, odd_tables, "subdaily_meta")
    base = sorted_rows(rollup_daily(obs, meta))
    shuffled = sorted_rows(rollup_daily(obs.repartition(13, F.rand(5)), meta.repartition(3)))
    assert base == shuffled


_texts = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).flatmap(
        lambda d: st.sampled_from([d.strftime("%Y-%m-%d"), d.strftime("%Y/%m/%d"), d.strftime("%Y%m%d")])),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.from_regex(r"\A[0-9]{8}\Z"),
    st.text(max_size=10),
)
