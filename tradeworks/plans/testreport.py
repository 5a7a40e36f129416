"""Per-service test reports from build results, and their verification.

Build: test cases (JUnit XML) get a status by priority FAIL > ERROR > SKIP >
PASS, a one-line reason (first line of the message, at most 300
characters) and a unit/integration kind from the test sources (package,
annotation or base class; name rules when the source is missing).  The
report has a detail part per (kind, service) and a summary per kind with
one row per service plus a grand-total row, written as Parquet partitioned
by kind and service.

Verify: recount the truth from the build results and compare it with the
written report: row counts per (kind, service), no class reported under the
wrong kind, unit plus integration equal to the total, summary rows equal to
recounted figures, and a total row equal to the sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.sources.reports import read_coverage, read_junit, scan_sources


def status_of() -> Column:
    return F.when(F.col("failure").isNotNull(), "FAIL").when(F.col("error").isNotNull(), "ERROR") \
            .when(F.col("skipped").isNotNull(), "SKIP").otherwise("PASS")


def first_line(c: Column, limit: int = 300) -> Column:
    text = F.trim(F.coalesce(c, F.lit("")))
    return F.substring(F.split(text, "\n").getItem(0), 1, limit)


def name_kind(fqn: Column) -> Column:
    """Fallback when no source was found: an 'integration' package or 'Integration' in the name."""
    simple = F.element_at(F.split(fqn, r"\."), -1)
    integration = F.concat(fqn, F.lit(".")).contains(".integration.") | simple.contains("Integration")
    return F.when(integration, "integration").otherwise("unit")


def test_methods(cases: DataFrame, sources: DataFrame) -> DataFrame:
    msg = F.coalesce(F.col("failure._message"), F.col("failure._VALUE"),
                     F.col("error._message"), F.col("error._VALUE"))
    status = status_of()
    reason = F.when(status.isin("FAIL", "ERROR"), first_line(msg)).otherwise(F.lit(""))
    src = sources.select("service", "class_fqn", F.col("kind").alias("__kind")).dropDuplicates(
        ["service", "class_fqn"])
    j = cases.join(src, ["service", "class_fqn"], "left")
    return j.select("service", "class_fqn",
                    F.element_at(F.split("class_fqn", r"\."), -1).alias("class_simple"),
                    "method", status.alias("status"), F.round("time", 3).alias("time"),
                    reason.alias("reason"), "timestamp",
                    F.coalesce("__kind", name_kind(F.col("class_fqn"))).alias("kind"))


def coverage_ratios(coverage: DataFrame) -> DataFrame:
    total = F.col("missed") + F.col("covered")
    pct = F.coalesce(F.try_divide(F.col("covered") * 100.0, total), F.lit(0.0))
    return coverage.groupBy("service").agg(
        F.round(F.max(F.when(F.col("type") == "LINE", pct)), 2).alias("line_coverage"),
        F.round(F.max(F.when(F.col("type") == "BRANCH", pct)), 2).alias("branch_coverage"))


def summary(methods: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per kind: one row per service and a total row (service 'TOTAL') from a rollup."""
    agg = methods.rollup("kind", "service").agg(
        F.count_distinct("class_fqn").alias("n_classes"), F.count(F.lit(1)).alias("n_methods"),
        F.count(F.when(F.col("status") == "PASS", 1)).alias("n_pass"),
        F.count(F.when(F.col("status") == "FAIL", 1)).alias("n_fail"),
        F.count(F.when(F.col("status") == "ERROR", 1)).alias("n_error"),
        F.count(F.when(F.col("status") == "SKIP", 1)).alias("n_skip"),
        F.round(F.sum("time"), 2).alias("total_time"), F.max("timestamp").alias("last_run"),
        F.grouping_id().alias("__g")).filter(F.col("__g") < 3)
    out = agg.join(coverage_ratios(coverage), "service", "left")
    unit_only = F.col("kind") == "unit"
    return out.select(
        "kind", F.when(F.col("__g") == 1, "TOTAL").otherwise(F.col("service")).alias("service"),
        F.when(F.col("__g") == 1, F.lit(None)).otherwise(F.col("n_classes")).alias("n_classes"),
        "n_methods", "n_pass", "n_fail", "n_error", "n_skip", "total_time",
        F.when(unit_only & (F.col("__g") == 0), F.coalesce("line_coverage", F.lit(0.0))).alias("line_coverage"),
        F.when(unit_only & (F.col("__g") == 0), F.coalesce("branch_coverage", F.lit(0.0))).alias("branch_coverage"),
        "last_run")


def build(spark: SparkSession, results_root: str, sources_root: str, out_dir: str,
          source_glob: str = "*.java", coverage_root: str | None = None) -> DataFrame:
    """Write detail and summary parts of the report; return the summary as written.

    Coverage XML is read from ``coverage_root`` (default: the results folder).
    """
    methods = test_methods(read_junit(spark, results_root),
                           scan_sources(spark, sources_root, source_glob))
    methods.write.mode("errorifexists").partitionBy("kind", "service").parquet(f"{out_dir}/detail")
    written = spark.read.parquet(f"{out_dir}/detail")
    summary(written, read_coverage(spark, coverage_root or results_root)) \
        .write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def read_report(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a written report back, skipping rows whose first column is empty."""
    detail = spark.read.parquet(f"{out_dir}/detail").filter(F.col("class_fqn").isNotNull())
    summ = spark.read.parquet(f"{out_dir}/summary").filter(F.col("service").isNotNull())
    return detail, summ


def verify(spark: SparkSession, results_root: str, sources_root: str, out_dir: str,
           source_glob: str = "*.java") -> DataFrame:
    """Checks of a written report against recounted build results: (check, kind, service, ok, detail)."""
    truth = test_methods(read_junit(spark, results_root), scan_sources(spark, sources_root, source_glob))
    detail, summ = read_report(spark, out_dir)
    keys = ["kind", "service"]
    t_rows = truth.groupBy(*keys).agg(F.count(F.lit(1)).alias("truth"),
                                      F.count(F.when(F.col("status") == "PASS", 1)).alias("truth_pass"))
    r_rows = detail.groupBy(*keys).agg(F.count(F.lit(1)).alias("report"))
    counts = t_rows.join(r_rows, keys, "full_outer").select(
        F.lit("row_count").alias("check"), *keys,
        F.coalesce("truth", F.lit(0)).eqNullSafe(F.coalesce("report", F.lit(0))).alias("ok"),
        F.concat_ws(" ", F.lit("report"), F.coalesce("report", F.lit(0)).cast("string"),
                    F.lit("truth"), F.coalesce("truth", F.lit(0)).cast("string")).alias("detail"))
    t_kind = truth.select("service", "class_simple", F.col("kind").alias("truth_kind")).distinct()
    mixed = detail.select(*keys, "class_simple").distinct().join(t_kind, ["service", "class_simple"]) \
        .filter(F.col("kind") != F.col("truth_kind")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_set("class_simple"))
                             .alias("__c"))
    wrong = detail.select(*keys).distinct().join(mixed, keys, "left").select(
        F.lit("no_cross_category").alias("check"), *keys, F.col("__n").isNull().alias("ok"),
        F.coalesce(F.array_join("__c", ","), F.lit("")).alias("detail"))
    unknown = detail.select("service", "class_simple").distinct() \
        .join(truth.select("service", "class_simple").distinct(), ["service", "class_simple"], "left_anti") \
        .groupBy("service").agg(F.count(F.lit(1)).alias("__n"))
    unknowns = unknown.select(F.lit("unknown_classes").alias("check"), F.lit(None).cast("string").alias("kind"),
                              "service", F.lit(False).alias("ok"),
                              F.concat(F.col("__n").cast("string"), F.lit(" classes")).alias("detail"))
    per_service = truth.groupBy("service").agg(F.count(F.lit(1)).alias("__t")).join(
        detail.groupBy("service").agg(F.count(F.lit(1)).alias("__r")), "service", "full_outer")
    sums = per_service.select(F.lit("unit_plus_integration").alias("check"),
                              F.lit(None).cast("string").alias("kind"), "service",
                              F.coalesce("__t", F.lit(0)).eqNullSafe(F.coalesce("__r", F.lit(0))).alias("ok"),
                              F.concat_ws(" ", F.lit("report"), F.coalesce("__r", F.lit(0)).cast("string"),
                                          F.lit("truth"), F.coalesce("__t", F.lit(0)).cast("string"))
                              .alias("detail"))
    s_body = summ.filter(F.col("service") != "TOTAL").select(*keys, "n_methods", "n_pass")
    body = s_body.join(t_rows, keys, "full_outer").select(
        F.lit("summary_counts").alias("check"), *keys,
        (F.coalesce("n_methods", F.lit(0)).eqNullSafe(F.coalesce("truth", F.lit(0))) &
         F.coalesce("n_pass", F.lit(0)).eqNullSafe(F.coalesce("truth_pass", F.lit(0)))).alias("ok"),
        F.concat_ws(" ", F.lit("methods"), F.coalesce("n_methods", F.lit(0)).cast("string"),
                    F.lit("pass"), F.coalesce("n_pass", F.lit(0)).cast("string")).alias("detail"))
    totals = summ.filter(F.col("service") == "TOTAL").select("kind", F.col("n_methods").alias("__tot")) \
        .join(truth.groupBy("kind").agg(F.count(F.lit(1)).alias("__truth")), "kind", "full_outer") \
        .select(F.lit("total_row").alias("check"), "kind", F.lit("TOTAL").alias("service"),
                F.coalesce("__tot", F.lit(-1)).eqNullSafe(F.coalesce("__truth", F.lit(0))).alias("ok"),
                F.concat_ws(" ", F.lit("total"), F.coalesce("__tot", F.lit(0)).cast("string"),
                            F.lit("truth"), F.coalesce("__truth", F.lit(0)).cast("string")).alias("detail"))
    return counts.unionByName(wrong).unionByName(unknowns).unionByName(sums) \
                 .unionByName(body).unionByName(totals)
