"""Topic model hyperparameters and presets."""

from dataclasses import dataclass

from topicloom.operators.features import MIN_DOC_FREQ, VOCABULARY_SIZE


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for feature extraction and classifier training.

    Attributes:
        vocabulary_size: Maximum number of terms to consider, ranked by frequency.
        min_doc_freq: Terms that appear in fewer training rows than this get zero weight.
        top_tags: Train only on rows with the N most frequent tags. None keeps all tags.
        unit_variance: Divide each term's TF-IDF by its standard deviation, so that all terms are
            regularised equally and their weights are comparable.
        penalty: L2 regularisation strength. Adds ``penalty / 2 * ||w||^2`` to the mean log loss.
        max_iterations: Maximum number of optimiser iterations. None means no limit.
        tolerance: The optimiser stops early once its relative improvement falls below this.
        must_converge: Raise an error at the iteration limit instead of returning the model.
    """

    vocabulary_size: int = VOCABULARY_SIZE
    min_doc_freq: int = MIN_DOC_FREQ
    top_tags: int | None = None
    unit_variance: bool = False
    penalty: float = 0.0
    max_iterations: int | None = 100
    tolerance: float = 1e-6
    must_converge: bool = False


# One class per tag, with no regularisation.
DEFAULT_SETTINGS = ModelSettings()

# A bounded-size model whose loss has a unique minimum, trained to convergence. Its weights are
# therefore unique, so use this preset to explain topics. The loss is flat near the minimum: it
# must be accurate to twelve digits for the probabilities to be accurate to about six.
PENALISED_SETTINGS = ModelSettings(
    top_tags=20,
    unit_variance=True,
    penalty=0.1,
    max_iterations=None,
    tolerance=1e-12,
    must_converge=True,
)

# The same model with the default iteration limit, since an unregularised trial never converges.
PENALTY_TUNING_SETTINGS = ModelSettings(top_tags=20, unit_variance=True)
