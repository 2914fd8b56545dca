"""The salted lookup join equals a plain join, with one key holding most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.joins import hot_keys, salted_lookup_join


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("seq"),
    ).union(spark.createDataFrame([(None, 99999)], "key string, seq long"))
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 50, 2)], "key string, v string")
    assert hot_keys(big, "key") == ["hot"]
    def rows(df):
        return sorted((tuple(r) for r in df.select("key", "seq", "v").collect()), key=lambda t: tuple(map(str, t)))

    for how in ("inner", "left"):
        assert rows(salted_lookup_join(big, lookup, "key", "seq", how)) == rows(big.join(lookup, "key", how))


def test_section_figures_match_brute_force(spark, sf01):
    import pandas as pd

    from ledgerlake.plans import search_reports

    got = search_reports.section_figures_by_half(spark, sf01).toPandas()
    rows = search_reports.search_companies(spark, sf01, None, ["company_id", "sic_codes", "current_assets", "year", "half"])
    from ledgerlake.functions.sic import sic_section

    sec = rows.select("company_id", "current_assets", "year", "half", F.transform("sic_codes", sic_section).alias("s")).toPandas()
    recs = []
    for r in sec.itertuples():
        for s in set(x for x in (r.s if r.s is not None else []) if x is not None):
            recs.append((r.year, r.half, s, r.current_assets))
    want = pd.DataFrame(recs, columns=["year", "half", "section", "ca"]).groupby(["year", "half", "section"])
    exp = want.agg(companies=("ca", "size"), with_ca=("ca", "count"), total=("ca", "sum"), median=("ca", "median"))
    got = got.set_index(["year", "half", "section"]).sort_index()
    exp = exp.sort_index()
    assert list(got.index) == list(exp.index)
    assert (got["companies"].values == exp["companies"].values).all()
    assert (got["with_current_assets"].values == exp["with_ca"].values).all()
    assert ((got["total_current_assets"].fillna(0) - exp["total"].fillna(0)).abs() < 1e-3).all()
    has = exp["with_ca"] > 0
    med_got, med_exp = got["median_current_assets"][has], exp["median"][has]
    lo = want["ca"].min()[has]
    hi = want["ca"].max()[has]
    assert ((med_got >= lo) & (med_got <= hi)).all()


def test_split_join_equals_a_plain_one(spark):
    from ledgerlake.operators.joins import split_lookup_join

    big = spark.range(1000).selectExpr("id AS seq", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('k', id % 200) END AS key")
    lookup = spark.range(100).selectExpr("concat('k', id) AS key", "id AS value").unionByName(spark.createDataFrame([("hot", -1)], "key string, value long"))
    for how in ("inner", "left"):
        found = split_lookup_join(big, lookup, "key", how)
        assert sorted(map(str, found.select("seq", "key", "value").collect())) == sorted(map(str, big.join(lookup, "key", how).select("seq", "key", "value").collect()))


def test_a_search_for_one_company_starts_no_job_before_it_is_read(spark, sf01, monkeypatch):
    from ledgerlake.operators import joins, search
    from ledgerlake.plans.search_reports import search_all_filings

    monkeypatch.setattr(joins, "hot_keys", None)
    found = search_all_filings(spark, sf01, search.SearchCriteria(company_id="04512345"))
    assert found.count() > 0 and {r["company_id"] for r in found.select("company_id").collect()} == {"4512345"}
