import pytest

from tests.support import corpus
from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import columns_read, count_plan_operators
from tests.support.tables import create_df, post
from topicloom import schemas
from topicloom.model.scoring import (
    compare_with_raw_scoring,
    score_posts,
    suggest_topics,
)
from topicloom.sources.tables import Tables


def test_predicted_topic_depends_only_on_body(spark, model):
    posts = [
        post(1, corpus.make_topic_body("chess"), "<baking>"),
        post(2, corpus.make_topic_body("sailing"), "<never-seen"),
        post(3, corpus.make_topic_body("baking"), None),
        post(4, None),
    ]
    scored_df = create_df(spark, posts).transform(score_posts, model)
    assert collect_sorted_rows(scored_df, "id", "topic") == [
        (1, "chess"),
        (2, "sailing"),
        (3, "baking"),
    ]
    assert all(model.labels[row.prediction] == row.topic for row in scored_df.collect())


def test_rescoring_overwrites_existing_scores(spark, model):
    scored_df = score_posts(
        create_df(spark, [post(1, corpus.make_topic_body("chess"))]), model
    )
    assert scored_df.columns == [*schemas.POSTS.names, "text", "prediction", "topic"]
    assert collect_sorted_rows(score_posts(scored_df, model)) == collect_sorted_rows(
        scored_df
    )


def test_scores_bodies_without_vocabulary_terms(spark, model):
    posts_df = create_df(spark, [post(1, ""), post(2, "<br>"), post(3, "東京 unheard")])
    topics = [row.topic for row in score_posts(posts_df, model).collect()]
    assert topics == [topics[0]] * 3
    assert topics[0] in corpus.TOPIC_WORDS


def test_long_bodies_are_not_truncated(spark, model):
    posts = [
        post(1, "unheard " * 50_000 + corpus.make_topic_body(tag), tag)
        for tag in corpus.TOPIC_WORDS
    ]
    assert all(
        row.topic == row.tags
        for row in score_posts(create_df(spark, posts), model).collect()
    )


def test_raw_scoring_misses_words_adjacent_to_markup(spark, model):
    posts = [post(1, "<b>rook</b> pawn, gambit. bishop! MAST"), post(2, "Oven dough")]
    comparison_df = compare_with_raw_scoring(create_df(spark, posts), model)
    assert collect_sorted_rows(
        comparison_df, "id", "raw_topic", "topic", "changed"
    ) == [
        (1, "sailing", "chess", True),
        (2, "baking", "baking", False),
    ]


def test_suggestions_rank_all_topics_when_fewer_than_requested(spark, model):
    posts_df = create_df(spark, [post(1, "rook pawn gambit bishop mast keel")])
    suggestions = collect_sorted_rows(
        suggest_topics(posts_df, model, count=5), "place", "topic", "probability"
    )
    assert [row[:2] for row in suggestions] == [
        (1, "chess"),
        (2, "sailing"),
        (3, "baking"),
    ]
    assert sum(probability for *_, probability in suggestions) == pytest.approx(1)


def test_scoring_reads_only_body_without_shuffle_or_python_udf(
    spark, corpus_data, model
):
    topics_df = score_posts(Tables(spark, corpus_data).posts(), model).select("topic")
    assert columns_read(topics_df) == {"body"}
    assert set(count_plan_operators(topics_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }
