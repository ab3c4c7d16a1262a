"""The multi-source job against the single-source jobs it combines."""

from pyspark.sql import functions as F

from frames import rows
from tidemark.booktrade import checks, jobs, reports
from tidemark.plans import new_job_folder


def test_many_sources_counts_match_single_source_jobs(spark, tables):
    root = new_job_folder(spark, "many-test")
    got = jobs.capture_many_sources(spark, tables, root)
    assert {r["source"] for r in got.select("source").distinct().collect()} == {"catalog", "stock", "partner"}

    def stacked(df):
        return {
            (r["extract_id"], t): r[c]
            for r in df.collect()
            for t, c in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"), ("unchanged", "unchanged"))
            if r[c] > 0
        }

    def of(source):
        return {(r["extract_id"], r["change_type"]): r["keys"] for r in got.where(F.col("source") == source).collect()}

    assert of("catalog") == stacked(reports.change_counts(spark, tables))
    stock = reports.stock_history(spark, tables).groupBy("extract_id", "change_type").count()
    assert of("stock") == {(r["extract_id"], r["change_type"]): r["count"] for r in stock.collect()}
    partner = jobs.capture_from_csv(spark, tables).groupBy("extract_id", "change_type").count()
    assert {k: v for k, v in of("partner").items() if k[1] != "unchanged"} == {
        (r["extract_id"], r["change_type"]): r["count"] for r in partner.collect()
    }
    refused = spark.read.parquet(f"{root}/refused").select("source").distinct()
    faulty = checks.role_validation(spark, tables).where(F.col("problem") != "key_and_ignored").select("source").distinct()
    assert rows(refused) == rows(faulty)
