"""Sinks round-trip the curated table exactly, and the physical plans have the intended shape."""

import csv
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from saleslens.operators.totals import totals_by_each, with_score_bucket
from saleslens.plans import keyed_load, refresh, reports, run
from saleslens.sources import catalog, clustered, csv_files
from saleslens.sources.schema import CURATED_SCHEMA
from tests.helpers import rows_of


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_and_replace(spark, odd):
    t = run.curated(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csv_files.write_curated_csv(t.limit(10), path)
    csv_files.write_curated_csv(t, path)
    assert same(csv_files.read_curated_csv(spark, path), csv_files.as_text_table(t))


def test_csv_files_are_small_enough_for_one_task(spark, odd, tmp_path):
    t = run.curated(spark, odd).limit(25).coalesce(1)
    csv_files.write_curated_csv(t, f"{tmp_path}/out", rows_per_file=10)
    sizes = [len(list(csv.DictReader(file.open(newline="", encoding="utf-8")))) for file in tmp_path.glob("out/part-*.csv")]
    assert sorted(sizes) == [5, 10, 10]


def test_clustered_layout_prunes_quarters(spark, odd):
    t = run.curated(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "out")
    clustered.write_clustered(t, path)
    back = clustered.read_clustered(spark, path)
    assert same(back, t)
    assert any(d.startswith("Quarter_Label=Q%3CNA%3E-%3CNA%3E") or d.startswith("Quarter_Label=Q<NA>") for d in os.listdir(path))
    one = back.where(F.col("Quarter_Label") == "Q2-2024")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Quarter_Label" in plan and "Q2-2024" in plan
    assert same(one, t.where(F.col("Quarter_Label") == "Q2-2024"))


def test_clustered_files_are_sorted_by_the_filter_columns(spark, sf001, tmp_path):
    clustered.write_clustered(run.curated(spark, sf001), f"{tmp_path}/out", partitions=3)
    files = list(tmp_path.glob("out/*/*.parquet"))
    assert files
    for file in files:
        columns = pq.ParquetFile(file).read(columns=list(clustered.SORT_COLUMNS)).to_pydict()
        keys = [[(v is not None, v) for v in row] for row in zip(*columns.values(), strict=True)]
        assert keys == sorted(keys), file


def test_refresh_writes_every_dataset_as_built(spark, odd, tmp_path):
    t = run.curated(spark, odd).persist()
    listed = {r["dataset"]: r for r in refresh.dashboard_refresh(t, str(tmp_path)).collect()}
    assert list(listed) == [name for name, _ in refresh.DATASETS]
    for name, build in refresh.DATASETS:
        expected = rows_of(build(t).collect())
        assert rows_of(spark.read.parquet(listed[name]["path"]).collect()) == expected, name
        assert listed[name]["rows"] == len(expected), name
    t.unpersist()


def test_refresh_reads_the_sales_once(spark, sf001):
    # Plans shorten long paths, so the folder has a short one.
    folder = tempfile.mkdtemp(prefix="sales-")
    # The totals take one scan of the stored sales, and all datasets read the totals only.
    run.curated(spark, sf001).limit(500).write.parquet(f"{folder}/housing_sales_raw")
    sales = spark.read.parquet(f"{folder}/housing_sales_raw")
    assert _raw_scans_in_final_plan(totals_by_each(with_score_bucket(sales), refresh.GROUPINGS)) == 1
    refresh.dashboard_refresh(sales, f"{folder}/out")
    cells = spark.read.parquet(f"{folder}/out/totals")
    assert {r[0]: r[1] for r in cells.groupBy("grouping").agg(F.sum("_units")).collect()} == dict.fromkeys(refresh.GROUPINGS, 500)


def test_catalog_replace_then_append(spark, sf001):
    t = run.curated(spark, sf001)
    name = "curated_sales_test_table"
    catalog.load_table(t, name, mode="replace")
    catalog.load_table(t, name, mode="replace")
    assert catalog.read_table(spark, name).count() == t.count()
    catalog.load_table(t, name, mode="append")
    assert catalog.read_table(spark, name).count() == 2 * t.count()
    spark.sql(f"DROP TABLE {name}")


def test_curation_plan_broadcasts_the_medians_and_never_uses_python(spark, sf001):
    t = run.curated(spark, sf001)
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_report_scan_reads_only_needed_columns(spark, sf001):
    df = reports.channel_efficiency(run.curated(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Buyer_Comments" not in plan.split("ReadSchema")[-1].split("\n")[0]


def _scans(node) -> int:
    """Scans of the raw export under a plan node, looking into adaptive plans and their stages."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _scans(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _scans(node.plan())
    if kind == "FileSourceScanExec":
        return int("housing_sales_raw" in node.toString())
    children = node.children()
    return 0 if kind == "ReusedExchangeExec" else sum(_scans(children.apply(i)) for i in range(children.size()))


def _raw_scans_in_final_plan(df) -> int:
    """Scans of the raw export in the executed (final adaptive) plan of ``df``."""
    df._jdf.collect()
    return _scans(df._jdf.queryExecution().executedPlan())


def test_multi_part_reports_read_the_sales_once(spark, sf001):
    # Reports with several parts roll them up from one aggregate; the cell tables they write
    # are small, so the final plans read no sales at all, and the slicer options one scan.
    for job in (run.post_load_checks, run.sliced_kpis, run.sliced_yoy_growth):
        assert _raw_scans_in_final_plan(job(spark, sf001)) == 0
    assert _raw_scans_in_final_plan(run.slicer_values(spark, sf001)) == 1


def test_table_rules_are_worked_out_once(spark):
    def sale(key, market="Hebbal", builder="Sobha", **others):
        return {"Project_ID": key, "Micro_Market": market, "Builder": builder, **others}

    sales = [sale("one"), sale("copy"), sale("copy"), sale("copy"), sale(None), sale(None, None), sale("bare", None), sale("bare", None)]
    # The same text in another column makes another sale.
    sales += [sale("two", Buyer_Type="NRI"), sale("two", Sales_Channel="NRI")]
    rows = [tuple(s.get(name) for name in CURATED_SCHEMA.names) for s in sales]
    loaded, quarantined = keyed_load.split_by_rules(spark.createDataFrame(rows, CURATED_SCHEMA))
    assert sorted(r["Project_ID"] for r in loaded.collect()) == ["copy", "one"]
    rules = sorted((r["Project_ID"] or "", *r["broken_rules"]) for r in quarantined.collect())
    assert rules == [
        ("", "null_id"),
        ("", "null_id", "null_market"),
        *[("bare", "null_market")] * 2,
        *[("copy", "repeat")] * 2,
        *[("two", "conflicting_id")] * 2,
    ]
    for part in (loaded, quarantined):
        assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString()
