"""The star schema published under fixed names."""

from riverbed.plans.sales import dim_products_job, fact_sales_job, publish_views_job


def test_publishing_replaces_earlier_relations_and_gives_the_same_report(spark, odd_dir):
    spark.sql("CREATE OR REPLACE VIEW sales_view AS SELECT 1 AS other")
    spark.range(3).createOrReplaceTempView("products_view")
    first = sorted(map(tuple, publish_views_job(spark, odd_dir).collect()))
    again = sorted(map(tuple, publish_views_job(spark, odd_dir).collect()))
    assert first == again and [row[0] for row in first] == ["customers_view", "orders_view", "products_view", "sales_view"]
    for name, job in (("products_view", dim_products_job), ("sales_view", fact_sales_job)):
        rows = job(spark, odd_dir)
        assert spark.table(name).columns == rows.columns
        assert spark.table(name).exceptAll(rows).isEmpty() and rows.exceptAll(spark.table(name)).isEmpty()
