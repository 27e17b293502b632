from tests.support.compare import collect_sorted_rows
from topicloom.plans.housekeeping import superseded_versions
from topicloom.sources.quoted_text import write_quoted_text


def test_lists_superseded_versions_of_published_folder(spark, at):
    for _ in range(2):
        write_quoted_text(spark.range(1), at("users"))
    ((path, _),) = collect_sorted_rows(superseded_versions(spark, at("users")))
    assert path.startswith(at("_history", "users", "v00000001"))
