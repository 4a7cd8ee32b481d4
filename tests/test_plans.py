"""Plan shape: work stays in the JVM, scans read only what a query needs."""

from riskframe import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_read_query(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    for name in ("kpi_department_risk_index", "validate_incidents", "anomaly_flags",
                 "page_executive_summary", "relate_by_month", "compliance_heatmap",
                 "recurrence_within_days", "report_kpi_summary", "measure_mom_change"):
        plan = _plan(getattr(catalog, name)(spark, src))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = catalog.kpi_sla_breach_rate(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<sla_deadline:string,resolved_date:string>" in plan


def test_slicer_filters_reach_the_scan(spark, data_dir):
    plan = _plan(catalog.slice_filter(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(department" in plan or "In(department" in plan


def test_suite_shuffles_only_ids_and_counts(spark, data_dir):
    plan = _plan(catalog.validate_incidents(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 2
    assert any(line.strip().startswith("+- FileScan parquet [incident_id#")
               and line.split("[", 1)[1].split("]", 1)[0].count(",") == 0
               for line in plan.split("\n"))
    keyed = [line for line in plan.split("\n") if "HashAggregate(keys=[incident_id" in line]
    assert keyed and all("functions=[partial_count(1)]" in line or "functions=[count(1)]" in line
                         for line in keyed)


def test_cross_filter_does_not_shuffle_the_target(spark, data_dir):
    plan = _plan(catalog.cross_filter(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_anomaly_flags_do_not_read_descriptions(spark, data_dir):
    assert "description" not in _plan(catalog.anomaly_flags(spark, f"{data_dir}/sf0.001"))


def test_broadcast_only_within_the_checked_bound(spark):
    from riskframe.plans.strategy import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(bounded_broadcast(small, max_bytes=80), "k")
        beyond = big.join(bounded_broadcast(small, max_bytes=79), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
