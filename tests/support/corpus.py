"""Synthetic posts on three topics, with distinct vocabularies that make their tags predictable."""

import random

from tests.support.tables import ANSWER, day, make_delivery, post

TOPIC_WORDS = {
    "baking": ["flour", "oven", "dough", "yeast"],
    "sailing": ["mast", "keel", "harbour", "tide"],
    "chess": ["rook", "pawn", "gambit", "bishop"],
}
FILLER_WORDS = ["the", "and", "how", "why", "help", "thanks", "problem"]


def make_topic_body(*tags):
    """Build a post body containing the full vocabulary of the given topics."""
    return f"<p>{' '.join(word for tag in tags for word in TOPIC_WORDS[tag])}</p>"


def posts():
    """Generate 150 questions, an answer to every third question, and a few duplicate rows."""
    rng = random.Random(1)
    questions = [_generate_question(rng, post_id) for post_id in range(1000, 1150)]
    answers = [
        post(
            question["id"] + 1000,
            question["body"],
            None,
            posttypeid=ANSWER,
            parentid=question["id"],
        )
        for question in questions[::3]
    ]
    return questions + answers + questions[:4] + answers[:2]


def deliveries():
    """Generate 45 new questions delivered over three days."""
    rng = random.Random(2)
    return [
        make_delivery(n, _generate_question(rng, n), on=5 + n % 3)
        for n in range(3000, 3045)
    ]


def _generate_question(rng, post_id):
    tags = rng.sample(list(TOPIC_WORDS), 2 if rng.random() < 0.2 else 1)
    words = rng.choices([word for tag in tags for word in TOPIC_WORDS[tag]], k=6)
    words += rng.choices(FILLER_WORDS, k=4)
    rng.shuffle(words)
    return post(
        post_id,
        f"<p>{' '.join(words).capitalize()}?</p>",
        "".join(f"<{tag}>" for tag in tags),
        owneruserid=rng.randint(1, 12),
        creationdate=day(1).replace(month=rng.randint(1, 3)),
    )
