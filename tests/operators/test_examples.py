from tests.support import odd_rows, plain
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.query_plans import shuffled_columns
from tests.support.tables import create_df
from topicloom.operators.distribution import expand_duplicates
from topicloom.operators.examples import (
    to_documents,
    explode_labels,
    examples_from_questions,
)

QUESTIONS = [
    post for post in odd_rows.POSTS if None not in (post["body"], post["tags"])
]


def test_examples_preserve_training_rows_and_deduplicate_text(spark):
    examples_df = examples_from_questions(create_df(spark, QUESTIONS))
    expected_rows = [
        (post["id"], plain.model_text(post["body"]), tag)
        for post in QUESTIONS
        for tag in plain.tag_list(post["tags"])
    ]
    assert collect_sorted_rows(
        expand_duplicates(explode_labels(examples_df))
    ) == sort_rows(expected_rows)
    copy_counts = [row.copies for row in to_documents(examples_df).collect()]
    assert (len(copy_counts), sum(copy_counts)) == (
        len({post["id"] for post in QUESTIONS}),
        len(expected_rows),
    )
    assert not any(
        columns & {"tag", "text"} for columns in shuffled_columns(examples_df)
    )
