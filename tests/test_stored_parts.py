"""Rows stored by folder are dealt out by it first, so that no task sorts a whole part of a table."""

from kinora.session import new_run_dir, stored, unsorted_folders, write_folders


def test_each_folder_is_written_by_few_tasks(spark):
    rows = stored(spark.range(0, 1000, 1, 20).selectExpr("id", "id % 2 AS half"), "halves", "half")
    assert len(rows.inputFiles()) <= 2
    assert sorted(r.id for r in rows.collect()) == list(range(1000))


def test_rows_that_are_not_dealt_out_are_not_shuffled(spark):
    rows = stored(spark.range(0, 1000, 1, 5).selectExpr("id", "id % 2 AS half"), "halves", "half", deal=False)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last = spark._jsparkSession.sharedState().statusStore().executionsList().last()
    assert "Exchange" not in last.physicalPlanDescription()
    assert sorted((r.id, r.half) for r in rows.collect()) == [(i, i % 2) for i in range(1000)]


def test_settings_return_when_the_last_scope_ends(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    with unsorted_folders(spark):
        with unsorted_folders(spark):
            assert spark.conf.get(key) == "32"
        assert spark.conf.get(key) == "32"
    assert spark.conf.get(key) == before


def test_tasks_do_not_sort_the_rows_of_several_folders(spark):
    rows = spark.range(0, 200_000, 1, 1).selectExpr("id", "id % 4 AS part")
    write_folders(rows, path := new_run_dir(spark, "parts"), "part")
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last = spark._jsparkSession.sharedState().statusStore().executionsList().last()
    assert "Sort" not in last.physicalPlanDescription()
    assert spark.read.parquet(path).count() == 200_000
