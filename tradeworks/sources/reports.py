"""Readers for build results: JUnit XML, JaCoCo coverage XML and test source files.

Layout under a root folder: ``<service>/.../TEST-<class fqn>.xml`` for test
results, ``<service>/.../jacoco*.xml`` for coverage and ``<service>/.../*.java``
for test sources (a ``service=<name>`` folder works too).  Files are parsed
by executors with Spark's XML and text sources; the class of a test case
comes from its file name, because a suite name can be overridden by a
display name.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE = "struct<_message:string,_VALUE:string>"
SUITE_SCHEMA = (f"_timestamp string, testcase array<struct<_name:string,_classname:string,_time:double,"
                f"failure:{MESSAGE},error:{MESSAGE},skipped:{MESSAGE}>>")
REPORT_SCHEMA = "_name string, counter array<struct<_type:string,_missed:bigint,_covered:bigint>>"


def service_of(path: Column, root: str) -> Column:
    """First folder under ``root`` ('service=' prefix removed)."""
    base = re.escape(root.rstrip("/").rsplit("/", 1)[-1])
    return F.regexp_extract(path, f"/{base}/(?:[^/=]+=)?([^/]+)/", 1)


def read_junit(spark: SparkSession, root: str) -> DataFrame:
    """One row per test case: service, class fqn (from the file name), method, time,
    timestamp of its suite and the failure / error / skipped elements."""
    df = spark.read.format("xml").option("rowTag", "testsuite").option("recursiveFileLookup", "true") \
        .schema(SUITE_SCHEMA).load(root) \
        .select("_metadata.file_path", "_timestamp", F.inline("testcase"))
    path = F.col("file_path")
    from_file = F.regexp_extract(path, r"TEST-([^/]+?)\.xml", 1)
    fqn = F.when(from_file != "", from_file).otherwise(F.col("_classname"))
    return df.select(service_of(path, root).alias("service"), fqn.alias("class_fqn"),
                     F.col("_name").alias("method"), F.coalesce("_time", F.lit(0.0)).alias("time"),
                     F.col("_timestamp").alias("timestamp"), "failure", "error", "skipped")


def read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Report-level coverage counters: (service, type, missed, covered)."""
    df = spark.read.format("xml").option("rowTag", "report").option("recursiveFileLookup", "true") \
        .schema(REPORT_SCHEMA).load(root)
    path = F.col("_metadata.file_path")
    return df.select(service_of(path, root).alias("service"), F.explode("counter").alias("__c")) \
             .select("service", F.col("__c._type").alias("type"),
                     F.col("__c._missed").alias("missed"), F.col("__c._covered").alias("covered"))


# classes that make a test an integration test when extended
INTEGRATION_BASE_CLASSES = ("IntegrationTestSupport", "IntegrationTestBase", "AbstractIntegrationTest")


# Declarations by the rules of the Java language: names of letters, digits, _ and $, and
# type parameters between a class's name and what it extends.
_NAME = r"[\p{L}_$][\p{L}\p{N}_$]*"
JAVA_COMMENT = r"(?s)/\*.*?\*/|//[^\r\n]*"
PACKAGE_DECLARATION = rf"(?:^|[\s;)])package\s+({_NAME}(?:\s*\.\s*{_NAME})*)\s*;"
CLASS_DECLARATION = rf"(?<![\w.@$])class\s+({_NAME})\s*(?:<[^{{]*?>\s*)?(?:extends\s+({_NAME}(?:\.{_NAME})*))?"


def read_texts(spark: SparkSession, root: str, glob: str, charset: str) -> DataFrame:
    """Whole files (path, value): as UTF-8 where their bytes are valid, else in ``charset``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(root)

    @F.pandas_udf("string")
    def decoded(contents: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else c.decode(charset, "replace") for c in contents], dtype=object)

    valid = F.is_valid_utf8(F.col("content").cast("string"))
    # Only the contents of the other files go to Python.
    return files.select("path", F.when(valid, F.col("content").cast("string")).otherwise(decoded(F.when(~valid, F.col("content")))).alias("value"))


def scan_sources(spark: SparkSession, root: str, glob: str = "*.java", charset: str = "cp949") -> DataFrame:
    """Test source files -> (service, class_fqn, kind) with kind 'integration' or 'unit'.

    Integration when the package contains an ``integration`` segment, the
    class carries ``@SpringBootTest``, or it extends a known integration base
    class; files without a package or class are skipped.  Files that aren't
    UTF-8 are read in ``charset``.
    """
    df = read_texts(spark, root, glob, charset)
    path = F.col("path")
    text = F.regexp_replace("value", JAVA_COMMENT, " ")
    package = F.regexp_replace(F.regexp_extract(text, PACKAGE_DECLARATION, 1), r"\s", "")
    cls = F.regexp_extract(text, CLASS_DECLARATION, 1)
    base = F.substring_index(F.regexp_extract(text, CLASS_DECLARATION, 2), ".", -1)
    integration = F.concat(F.lit("."), package, F.lit(".")).contains(".integration.") | \
        text.rlike(r"@SpringBootTest\b") | base.isin(*INTEGRATION_BASE_CLASSES)
    return df.select(service_of(path, root).alias("service"),
                     F.concat(package, F.lit("."), cls).alias("class_fqn"),
                     F.when(integration, "integration").otherwise("unit").alias("kind"),
                     ((package != "") & (cls != "")).alias("__ok")) \
        .filter("__ok").drop("__ok")
