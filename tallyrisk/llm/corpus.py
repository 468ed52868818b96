"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import gc
import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise

_log = logging.getLogger(__name__)


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if `func` references it inside a lambda."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_unused_resources(spark: SparkSession) -> None:
    """Release the broadcasts and shuffle files of steps that are already materialised.

    Spark cleans them up only after garbage collection, which it forces every 30 minutes by default.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of `jcmd System.trim_native_heap`, if the JVM supports it.

    The C allocator retains off-heap memory freed by the JVM, which would otherwise keep counting
    against a container's memory limit.
    """
    jvm = spark.sparkContext._jvm
    try:
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        args[1] = "systemTrimNativeHeap"
        # The server's implementation class is not public, so look up the method on its interface.
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        _log.debug("%s", invoke_method.invoke(mbean_server, args))
    except (Py4JError, PySparkException) as error:
        _log.debug("this JVM keeps its freed memory: %s", error)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `doc_id`, `label` and `text`, at most half per label.

    Sampling is by id hash. Labels other than 0 and 1 are ignored, as are null ids and ids with
    conflicting labels. If an id has several texts, the lexicographically greatest is used.
    """
    mean_labels = (
        labels.filter(F.col(label_col).isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    sampled_labels = union_all(
        mean_labels.filter(F.col("label") == value)
        .select("doc_id", F.lit(value).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for value in (0, 1)
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max(text_or_empty()).alias("text"))


def select_kept_documents(
    documents: DataFrame, decisions: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the documents marked `kept`, deduplicated by `keys`, with all their columns.

    `decisions` has one row per join key, with a `kept` flag and the row count `n_rows`.
    Only dropped and duplicate keys are joined to the documents.
    """
    flagged_keys = materialise(
        decisions.filter("NOT kept OR n_rows > 1").select(*keys, "kept")
    )
    keyed_docs = documents.select(F.struct("*").alias("row"), *alias_columns(**keys))
    result_df = lookup_join(
        keyed_docs, flagged_keys.select(*keys), list(keys), "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept").select(*keys)
    if not duplicate_keys.isEmpty():
        duplicate_docs = lookup_join(
            keyed_docs, duplicate_keys, list(keys), "left_semi"
        )
        result_df = result_df.unionByName(duplicate_docs.dropDuplicates(list(keys)))
    return result_df.select("row.*")
