"""Physical-plan checks: filters reach the scan, hot keys are combined before shuffles,
and Python runs only in the page pass."""

import re

from finstat.operators import financials as fin
from finstat.operators import prices as pr
from finstat.operators import statements as st
from finstat.plans import financials, statements
from finstat.sources import read_documents, read_input, read_pages
from finstat.operators import extract as ex


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filters_reach_the_scan(spark, data_dir):
    text = plan(ex.extract_raw_statements(read_pages(spark, str(data_dir / "sf0.01"))))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,statement)]" in text
    assert "fetched_at" not in text.split("FileScan")[1].split("\n")[0]
    assert "MapInArrow" in text


def test_statement_jobs_stay_in_the_jvm(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    for df in [statements.quarterly_margins(spark, folder), st.validate_statements(read_documents(spark, folder))]:
        text = plan(df)
        assert "Python" not in text and "Arrow" not in text
    assert "EqualTo(duration,1), EqualTo(doc_type,1)" in plan(statements.quarterly_margins(spark, folder))


def test_classification_limits_before_the_shuffle(spark, data_dir):
    text = plan(st.classify_statements(read_documents(spark, str(data_dir / "sf0.01"))))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_keyed_merges_combine_before_the_shuffle(spark, data_dir):
    good, _ = pr.clean_prices(read_input(spark, str(data_dir / "sf0.01"), "price_rows"))
    text = plan(pr.latest_prices(good))
    assert "partial_max_by" in text
    state, _ = financials.build_state(read_documents(spark, str(data_dir / "sf0.01")),
                                      read_input(spark, str(data_dir / "sf0.01"), "company_registry"))
    assert "partial_max_by" in plan(state)


def test_per_document_work_does_not_shuffle(spark, data_dir):
    """Trimming, validation, widening and transposition run inside the scan's tasks."""
    docs = read_documents(spark, str(data_dir / "sf0.01"))
    for df in [st.trim_leading_cells(docs), st.validate_statements(docs), st.transpose_statements(docs),
               st.widen_statements(docs), st.normalize_statements(docs)[0]]:
        assert not re.search(r"Exchange (hashpartitioning|RoundRobinPartitioning|rangepartitioning|SinglePartition)",
                             plan(df))


def test_ranking_never_sorts_a_whole_cohort(spark):
    cols = ", ".join(f"{m} double" for m in fin.HIGHER_IS_BETTER + fin.LOWER_IS_BETTER)
    measured = spark.createDataFrame([], f"stock_symbol string, duration int, period_end date, {cols}")
    windows = [line for line in plan(fin.rank_companies(measured)).splitlines() if "Window [" in line]
    # Windows run over the values of one bucket, or over the totals of a cohort's buckets.
    assert windows and all("bucket#" in w or "sum(n#" in w for w in windows)


def test_generated_methods_are_short_enough_to_compile(spark, data_dir):
    """The JVM never compiles a method of more than 8000 bytes, which makes it many times slower."""
    folder = str(data_dir / "sf0.01")
    good, _ = pr.clean_prices(read_input(spark, folder, "price_rows"))
    state = spark.createDataFrame([], "stock_symbol string, duration int, period_end date, field string, amount double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in [pr.latest_prices(good), fin.wide_financials(state).sort("stock_symbol")]:
            text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
            assert sizes and max(sizes) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
