"""Tests for distributed execution: task retries, skew handling, and JVM-only plans for native operators."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.llm.support import create_corpus_df, replace_words, generate_text, table
from tests.support import assert_same_rows, collect_rows
from tickstrata.llm import frames, lm_scoring, shingle_sets
from tickstrata.llm.decontamination import flag_contaminated
from tickstrata.llm.frames import repartition_and_group, salted_join
from tickstrata.llm.jaccard_join import near_duplicate_groups
from tickstrata.llm.line_dedup import drop_common_lines
from tickstrata.llm.lm_scoring import score_documents
from tickstrata.llm.suffix_dedup import remove_repeats
from tickstrata.session import configured
from tickstrata.sources.storage import Folder

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeats, score_documents]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    docs = create_corpus_df(
        spark, (replace_words(generate_text(i % 7, 99), i) for i in range(30))
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = collect_rows(
            operator(docs.mapInArrow(fail_on_first_attempt, docs.schema))
        )
    assert_same_rows(actual, operator(docs))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    sql_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 24,
    }
    with configured(
        spark, {f"spark.sql.{name}": value for name, value in sql_conf.items()}
    ):
        joined_df = salted_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")),
            "key",
            ["id"],
        )
        partition_sizes = [
            count
            for _, count in collect_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 8000


def test_partition_count_is_capped_for_millions_of_groups(spark, capsys):
    repartition_and_group(
        spark.range(10).select((col("id") % 3).alias("key")), "key", 25_000_000
    ).count().explain()
    (n_partitions,) = re.findall(
        r"hashpartitioning\(key#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert (
        int(n_partitions)
        == frames.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, score_documents])
def test_multiple_groups_per_task_do_not_change_results(spark, monkeypatch, operator):
    docs = create_corpus_df(
        spark, (replace_words(generate_text(i % 7, 99), i) for i in range(60))
    )
    expected = collect_rows(operator(docs))
    monkeypatch.setattr(frames, "TASKS_PER_CORE", 1)
    monkeypatch.setattr(shingle_sets, "BUCKET_BYTES", 500)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 500)
    assert_same_rows(operator(docs), expected)


@pytest.mark.parametrize("name", ["lines", "benchmark"])
def test_native_operators_run_as_compiled_jvm_code(spark, monkeypatch, capsys, name):
    original_write = Folder.write_parquet

    def explain_and_write(folder, df):
        df.explain()
        df.explain("codegen")
        original_write(folder, df)

    monkeypatch.setattr(Folder, "write_parquet", explain_and_write)
    docs = create_corpus_df(spark, [generate_text(1, 50)] * 3)
    benchmark_df = table(
        spark, [(1, generate_text(1, 20))], "item_id long, text string"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        (
            drop_common_lines(docs)
            if name == "lines"
            else flag_contaminated(docs, benchmark_df)
        ).explain()
    plans = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans))) < JIT_LIMIT_BYTES
    )
