"""Brute-force reference implementations of the library's logic, in plain Python and NumPy."""

import math
import re
from collections import Counter

import numpy as np

from tests.support.tables import read_table


def strip_markup(body):
    return re.sub("<[^>\n\r\x85\u2028\u2029]*>", "", body)


def model_text(body, word_chars="A-z"):
    without_urls = re.sub("http[^ \t\n\x0b\f\r]+", "", strip_markup(body))
    return " ".join(re.findall(f"[{word_chars}]+", without_urls)).lower()


def tag_list(tags):
    return (
        []
        if tags is None
        else tags.replace("<", " ").replace(">", "").strip(" ").split(" ")
    )


def distinct_by_frequency(values):
    """Return the distinct values by descending frequency, breaking ties by value."""
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def idf_weights(documents, min_doc_freq=5):
    """Compute the IDF weight of each term in the tokenized documents."""
    doc_freqs = Counter(term for terms in documents for term in set(terms))
    return {
        term: (
            math.log((len(documents) + 1) / (count + 1))
            if count >= min_doc_freq
            else 0.0
        )
        for term, count in doc_freqs.items()
    }


def softmax(margins):
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


def fit_regularised_model(documents, tags, penalty):
    """Fit logistic regression on standardised TF-IDF by gradient descent with momentum.

    Returns the probability of each document's true tag, and the weights keyed by (tag, term).
    """
    idf = idf_weights(documents)
    terms = [term for term in idf if idf[term] > 0]
    labels = distinct_by_frequency(tags)
    tfidf = np.array(
        [[Counter(doc)[term] * idf[term] for term in terms] for doc in documents]
    )
    features = (tfidf - tfidf.mean(axis=0)) / tfidf.std(axis=0, ddof=1)
    targets = np.array([[tag == label for label in labels] for tag in tags])
    # The last row of the weights holds the intercepts, which aren't penalised.
    inputs = np.column_stack([features, np.ones(len(tags))])
    penalties = np.array([[penalty]] * len(terms) + [[0]])
    step_size = 1 / (np.linalg.norm(inputs, 2) ** 2 / len(tags) / 2 + penalty)
    weights = velocity = np.zeros((len(terms) + 1, len(labels)))
    while True:
        probabilities = softmax(inputs @ weights)
        gradient = (
            inputs.T @ (probabilities - targets) / len(tags) + penalties * weights
        )
        if abs(gradient).max() < 1e-9:
            break
        is_descent_direction = np.vdot(gradient, velocity) < 0
        velocity = velocity * is_descent_direction - step_size * gradient
        weights = weights + velocity
    coefs = {
        (labels[k], terms[j]): weight for (j, k), weight in np.ndenumerate(weights[:-1])
    }
    return probabilities[targets], coefs


class ExportedModel:
    """Scores text using only the rows of an exported weight table."""

    def __init__(self, rows):
        self.topics = [
            topic for _, topic in sorted({(row.label, row.topic) for row in rows})
        ]
        self._weights = {}
        for row in rows:
            label_weights = self._weights.setdefault(
                row.term, np.zeros(len(self.topics))
            )
            label_weights[row.label] = row.weight * (
                1 if row.term is None else row.term_scale
            )

    def probabilities(self, tokens):
        """Return a mapping from topic to predicted probability."""
        margins = self._weights[None] + sum(
            self._weights.get(token, 0) for token in tokens
        )
        return dict(zip(self.topics, softmax(margins), strict=True))

    def topic_of_tokens(self, tokens):
        probabilities = self.probabilities(tokens)
        return max(probabilities, key=probabilities.get)

    def topic(self, post):
        return self.topic_of_tokens(model_text(post["body"]).split(" "))


class InMemoryTables:
    """A folder of tables loaded into plain Python collections."""

    def __init__(self, folder):
        self.folder = folder
        self.posts = read_table(folder, "posts")
        self.deliveries = read_table(folder, "daily_posts")
        self.users = {user["id"]: user for user in read_table(folder, "users")}
        self.types = {row["id"]: row["type"] for row in read_table(folder, "posttypes")}
        self.stop_words = {
            row["word"].lower() for row in read_table(folder, "stop_words")
        }

    def with_body(self, posts, post_type=None):
        """Return posts with a non-null body, optionally filtered by post type."""
        return [
            post
            for post in posts
            if post["body"] is not None
            and post_type in (None, self.types.get(post["posttypeid"]))
        ]

    def training_rows(self, posts):
        """Return an ``(id, text, tag)`` row for each tag of each question."""
        return [
            (question["id"], model_text(question["body"]), tag)
            for question in self.with_body(posts, "Question")
            for tag in tag_list(question["tags"])
        ]

    def terms(self, text):
        return [token for token in text.split(" ") if token not in self.stop_words]

    def newest_posts(self):
        """Return the latest record for each post, keyed by id."""

        def recency_key(row):
            keys = (
                row.get(name) for name in ("lasteditdate", "delivered_at", "row_id")
            )
            return [(key is not None, key) for key in keys]

        return {
            row["id"]: row
            for row in sorted(self.posts + self.deliveries, key=recency_key)
        }
