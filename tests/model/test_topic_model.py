from unittest.mock import patch

import pytest

from topicloom.model.topic_model import build_feature_stages


def test_sends_vocabulary_in_single_py4j_call(spark):
    terms = [f"term{n}" for n in range(20_000)]
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as spy_send_command:
        _, vectorizer, _ = build_feature_stages(terms, [1.0] * len(terms))
    assert sum("term" in call.args[0] for call in spy_send_command.call_args_list) == 1
    assert (vectorizer.vocabulary, vectorizer.getVocabSize()) == (terms, len(terms))


@pytest.mark.parametrize(
    "terms", [[""], [" "], ["", "a\\n", "é\r"], ["a", ""], ["a\nb", "c"]]
)
def test_vocabulary_preserves_edge_case_terms_in_order(spark, terms):
    _, vectorizer, _ = build_feature_stages(terms, [1.0] * len(terms))
    assert vectorizer.vocabulary == terms
