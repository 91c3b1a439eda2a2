"""Read and write articles as Hadoop SequenceFiles, with the title as key and the markup as value (both ``Text``).

PySpark's SequenceFile methods pass every record through a Python worker. This module calls the underlying
converters directly, so the records stay in the JVM. The converters are not part of Spark's public API.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from linkloom.storage.files import Folder

_TEXT = "org.apache.hadoop.io.Text"
_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"


def part_files_glob(folder: Folder | str) -> str:
    return f"{folder}/part*"


def read_articles(spark: SparkSession, folder: Folder | str) -> DataFrame:
    """Read ``(title, body)`` from the ``part*`` files in a folder."""
    spark_pkg = spark._jvm.org.apache.spark
    text_cls = _java_class(spark, _TEXT)
    records = spark._jsc.sequenceFile(
        part_files_glob(folder),
        text_cls,
        text_cls,
        spark.sparkContext.defaultParallelism,
    )
    # The converter only needs a Hadoop configuration to copy writables other than Text.
    pair_rdd = _convert_rdd(
        spark, records.rdd(), spark_pkg.api.python.WritableToJavaConverter(None)
    )
    jdf = spark._jsparkSession.createDataset(
        pair_rdd, _string_pair_encoder(spark)
    ).toDF()
    return DataFrame(jdf, spark).toDF("title", "body")


def write_articles(articles: DataFrame, folder: Folder | str) -> None:
    """Write ``(title, body)`` to a new folder. Rows with nulls are dropped because the format cannot store them."""
    spark = articles.sparkSession
    spark_pkg = spark._jvm.org.apache.spark
    text_cls = _java_class(spark, _TEXT)
    non_null_df = articles.select("title", "body").filter(
        "title IS NOT NULL AND body IS NOT NULL"
    )
    pair_rdd = getattr(non_null_df._jdf, "as")(_string_pair_encoder(spark)).rdd()
    if pair_rdd.getNumPartitions() == 0:
        # Write one empty partition, since a folder with no part files cannot be read back.
        pair_rdd = spark._jsc.parallelize([], 1).rdd()
    records = _convert_rdd(
        spark, pair_rdd, spark_pkg.api.python.JavaToWritableConverter()
    ).toJavaRDD()
    save = spark_pkg.api.java.JavaPairRDD.fromJavaRDD(records).saveAsNewAPIHadoopFile
    Folder(spark, folder).publish(
        lambda path: save(path, text_cls, text_cls, _java_class(spark, _OUTPUT_FORMAT))
    )


def _java_class(spark: SparkSession, class_name: str) -> JavaObject:
    return spark._jvm.java.lang.Class.forName(class_name)


def _string_pair_encoder(spark: SparkSession) -> JavaObject:
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.STRING(), encoders.STRING())


def _convert_rdd(
    spark: SparkSession, pair_rdd: JavaObject, converter: JavaObject
) -> JavaObject:
    return spark._jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(
        pair_rdd, converter, converter
    )
