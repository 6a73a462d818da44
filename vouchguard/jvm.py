"""Wrappers for features with no public PySpark API. Only this module accesses PySpark's private attributes."""

from collections.abc import Sequence

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.internal import InternalFunction


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes: how much of a file one task should read."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration that the session uses for file I/O."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, class_name)


def java_array(
    spark: SparkSession, item_class: JavaClass, items: Sequence[JavaObject]
) -> JavaArray:
    """Create a Java array from the given objects."""
    array = spark.sparkContext._gateway.new_array(item_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array


def parse_csv_records(reader: DataFrameReader, records_df: DataFrame) -> DataFrame:
    """Parse a column of CSV records in the JVM. The public API would send each record through a Python worker."""
    spark = records_df.sparkSession
    string_dataset = getattr(records_df._jdf, "as")(
        java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(reader._jreader.csv(string_dataset), spark)


def smallest_k_values(value: Column, k: int) -> Column:
    """Collect the ``k`` smallest values per group in ascending order, using a bounded heap to avoid a full sort."""
    return InternalFunction.collect_top_k(value, k, True)


def zone_ids(spark: SparkSession) -> list[str]:
    """Return the time zone IDs available in the JVM."""
    zones = java_class(spark, "java.time.ZoneId").getAvailableZoneIds()
    return java_class(spark, "java.lang.String").join(",", zones).split(",")
