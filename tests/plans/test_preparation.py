from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.tables import post, write_tables
from topicloom.operators.distribution import expand_duplicates
from topicloom.operators.examples import explode_labels, examples_from_checkpoint
from topicloom.plans.preparation import checkpoint_question_tags, staged_training_rows
from topicloom.sources.versions import VersionedFolder


def test_restart_resumes_from_checkpoint_without_reading_posts(spark, odd_data, at):
    initial = checkpoint_question_tags(spark, odd_data, at("checkpoint"))
    resumed = checkpoint_question_tags(spark, at("no-such-staging"), at("checkpoint"))
    assert collect_sorted_rows(resumed.rows) == collect_sorted_rows(initial.rows)
    assert resumed.row_count == len(collect_sorted_rows(initial.rows))
    expected = collect_sorted_rows(staged_training_rows(spark, odd_data))
    assert (
        collect_sorted_rows(
            expand_duplicates(explode_labels(examples_from_checkpoint(resumed.rows)))
        )
        == expected
    )


def test_uncommitted_checkpoint_is_rebuilt(spark, odd_data, at):
    with stopped_at(VersionedFolder, "commit"):
        checkpoint_question_tags(spark, odd_data, at("checkpoint"))
    staging = write_tables(at("staging"), posts=[post(1, "<b>Kept</b> 1", "<a><b>")])
    rebuilt = checkpoint_question_tags(spark, staging, at("checkpoint"))
    assert collect_sorted_rows(rebuilt.rows) == [(1, "Kept 1", "a"), (1, "Kept 1", "b")]


def test_checkpoint_materializes_cache_when_enabled_and_unpersists_on_release(
    spark, corpus_data, at
):
    def count_cached_rdds():
        return len(spark.sparkContext._jsc.sc().getRDDStorageInfo())

    spark.catalog.clearCache()
    assert not checkpoint_question_tags(
        spark, corpus_data, at(), cache=False
    ).rows.is_cached
    initial_count = count_cached_rdds()
    checkpoint = checkpoint_question_tags(spark, corpus_data, at())
    assert count_cached_rdds() == initial_count + 1
    checkpoint.release()
    assert not checkpoint.rows.storageLevel.useMemory
