import pytest

from tests.support import corpus
from tests.support.compare import collect_sorted_rows
from tests.support.query_plans import shuffled_columns
from tests.support.tables import ANSWER, post, write_parquet_file, write_tables
from topicloom import schemas
from topicloom.model.tag_sets import TagSetModel
from topicloom.plans.tagging import predict_tag_sets, train_tag_sets
from topicloom.sources.literal import create_literal_df


def test_model_keeps_rare_tags_and_predicts_full_tag_sets(spark, at):
    rare_tag_posts = [post(n, "yarn wool", "<knitting>") for n in range(5)] + [
        post(5, "", "<once>")
    ]
    staging = write_tables(at("staging"), posts=corpus.posts() + rare_tag_posts)
    train_tag_sets(spark, staging, at("model"))
    model_tags = {
        tag
        for (tag,) in collect_sorted_rows(
            TagSetModel.load(spark, at("model")).weights, "tag"
        )
    }
    assert model_tags == {*corpus.TOPIC_WORDS, "knitting", "once"}

    bodies = [corpus.make_topic_body("sailing", "baking"), "Wool?", "", "unknown", None]
    questions = [post(n, body, "<misleading>") for n, body in enumerate(bodies)]
    posts_path = write_parquet_file(
        at("posts.parquet"), [*questions, post(9, posttypeid=ANSWER)], schemas.POSTS
    )
    predictions_df = predict_tag_sets(
        spark, posts_path, staging, at("model"), at("tags")
    )
    assert collect_sorted_rows(predictions_df, "id", "predicted_tags") == [
        (0, ["baking", "sailing"]),
        (1, ["knitting"]),
        (2, []),
        (3, []),
    ]
    with pytest.raises(FileExistsError):
        train_tag_sets(spark, staging, at("model"))


def test_predict_shuffles_text_once_and_never_shuffles_scores(
    spark, configure, corpus_data, at
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    train_tag_sets(spark, corpus_data, at("model"))
    texts_df = create_literal_df(
        spark, "id bigint, text string", [(1, "rook pawn"), (2, "")]
    )
    predictions_df = TagSetModel.load(spark, at("model")).predict(texts_df)
    assert shuffled_columns(predictions_df) == [{"id", "text"}]
    assert collect_sorted_rows(predictions_df) == [(1, ["chess"]), (2, [])]
