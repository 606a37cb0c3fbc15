from kifu.sinks import console_stream, latest_run, print_lines, write_table, write_text_report


def test_print_lines(spark, capsys):
    df = spark.createDataFrame([("KGS", "count", 3), ("KGS", "max", 9)], "d string, s string, v bigint")
    print_lines(df.orderBy("s"), "d", "s", "v")
    assert capsys.readouterr().out.splitlines() == ["(KGS,count,3)", "(KGS,max,9)"]


def test_every_row_is_printed(spark, tmp_path, capfd):
    many = spark.range(1500).selectExpr("cast(id as string) a")
    print_lines(many.orderBy("a"), "a")
    assert len(capfd.readouterr().out.splitlines()) == 1500
    spark.range(30).selectExpr("cast(id as string) a").coalesce(1).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("a string").parquet(f"{tmp_path}/in")
    query = console_stream(stream, f"{tmp_path}/checkpoint", "a")
    query.processAllAvailable()
    query.stop()
    assert sum(line.startswith("(") for line in capfd.readouterr().out.splitlines()) == 30


def test_runs_are_versions_not_overwrites(spark, tmp_path):
    base = f"file:{tmp_path}/report"
    df = spark.createDataFrame([("GoGoD ", "mean", 5)], "d string, s string, v bigint")
    first = write_text_report(df, base, "d", "s", "v")
    second = write_table(df, base)
    assert latest_run(spark, base) == second != first
    assert [r.value for r in spark.read.text(first).collect()] == ["(GoGoD ,mean,5)"]


def test_compare_is_refused_without_saved_offline_reports(spark, tmp_path):
    import pytest

    from kifu.plans.run_all import saved_baselines
    from kifu.sources.baseline import BaselineError

    reports = f"file:{tmp_path}/reports"
    with pytest.raises(BaselineError):
        saved_baselines(spark, reports)
    # Made-up saved reports, written the way the offline job writes them.
    lengths = spark.createDataFrame([("KGS", "count", 3)], "d string, s string, v bigint")
    shares = spark.createDataFrame([("KGS", "black", "1.0")], "d string, w string, s string")
    write_text_report(lengths, f"{reports}/length_report", "d", "s", "v")
    write_text_report(shares, f"{reports}/share_report", "d", "w", "s")
    length_base, share_base = saved_baselines(spark, reports)
    assert [tuple(r) for r in length_base.collect()] == [("KGS", "count", 3)]
    assert [tuple(r) for r in share_base.collect()] == [("KGS", "black", 1.0)]
