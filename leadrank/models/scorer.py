"""Production scoring pipeline: feature state and classifier trained, saved and applied together."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from leadrank.models.base import Learner, Model, impute_inputs, input_means
from leadrank.models.boosting import AdaBoost, BoostedTrees, Booster, boost
from leadrank.models.logistic import Logistic
from leadrank.models.mllib import RandomForest
from leadrank.models.neighbours import NearestNeighbours
from leadrank.models.trees import TreeModel
from leadrank.operators.feature_state import FeatureState, with_default_split
from leadrank.operators.features import ALL_FEATURES, MODEL_INPUTS, is_scorable
from leadrank.operators.frames import cached, create_literal_table
from leadrank.sources.output import Output

FINAL_MODEL = BoostedTrees(rounds=150, learning_rate=0.1, depth=6, leaf_l2=5)
LEARNER_TYPES = {
    "knn": NearestNeighbours,
    "logistic": Logistic,
    "random_forest": RandomForest,
    "adaboost": AdaBoost,
    "boosted_trees": BoostedTrees,
}
MODEL_CARD_TABLE = "model_card"
MODEL_CARD_SCHEMA = "kind string, settings string, inputs array<string>, means array<double>, state string"


@dataclass(frozen=True)
class Scorer:
    """Scores raw customer rows. It is stored as plain tables, so loading it executes no code.

    ``inputs`` maps each input to its training mean, used to impute missing values in scorable rows.
    """

    state: FeatureState
    inputs: Mapping[str, float]
    learner: Learner
    model: Model

    @classmethod
    def train(
        cls,
        leads: DataFrame,
        learner: Learner = FINAL_MODEL,
        inputs: Sequence[str] = MODEL_INPUTS,
        state: FeatureState | None = None,
    ) -> "Scorer":
        """Fit on raw leads that are labelled and scorable, reusing ``state`` if given."""
        leads = with_default_split(leads)
        inputs = _validate_inputs(inputs)
        state = state or FeatureState.fit(leads, inputs)
        with _prepare_training_data(leads, state, inputs) as (training, means):
            return cls(state, means, learner, learner.fit(training))

    @classmethod
    def train_boosted(
        cls, leads: DataFrame, configs: Sequence[tuple[Booster, Sequence[str]]]
    ) -> list["Scorer"]:
        """Fit each booster on its own inputs, as ``train`` would, sharing passes over the data."""
        learners, input_sets = zip(
            *[(learner, _validate_inputs(inputs)) for learner, inputs in configs]
        )
        leads = with_default_split(leads)
        all_inputs = _validate_inputs([name for names in input_sets for name in names])
        state = FeatureState.fit(leads, all_inputs)
        with _prepare_training_data(leads, state, all_inputs) as (training, means):
            models = boost(training, learners, input_sets)

        def build_scorer(
            learner: Booster, inputs: Sequence[str], model: TreeModel
        ) -> "Scorer":
            selected_means = {name: means[name] for name in inputs}
            indices = map(all_inputs.index, inputs)
            return cls(
                state.only(inputs), selected_means, learner, model.only(list(indices))
            )

        return list(map(build_scorer, learners, input_sets, models))

    @classmethod
    def load(cls, store: Output) -> "Scorer":
        """Load a saved scorer of any type; raise if the feature state fingerprint doesn't match."""
        state = FeatureState.load(store)
        model_card = store.read(MODEL_CARD_TABLE, MODEL_CARD_SCHEMA).first()
        if model_card.state != state.fingerprint:
            raise ValueError(
                f"the model and the feature state in {store.folder} do not match"
            )
        learner = LEARNER_TYPES[model_card.kind](**json.loads(model_card.settings))
        return cls(
            state,
            dict(zip(model_card.inputs, model_card.means)),
            learner,
            learner.load(store),
        )

    def save(self, store: Output) -> None:
        """Save the scorer to ``store``, overwriting any existing one."""
        kind = {learner_type: kind for kind, learner_type in LEARNER_TYPES.items()}[
            type(self.learner)
        ]
        names, means = zip(*self.inputs.items())
        model_card = (
            kind,
            json.dumps(asdict(self.learner)),
            names,
            means,
            self.state.fingerprint,
        )
        self.state.save(store)
        self.model.save(store)
        store.write(
            MODEL_CARD_TABLE,
            create_literal_table(store.spark, [model_card], MODEL_CARD_SCHEMA),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` to raw rows; it is null if a row cannot be scored.

        All model types except nearest neighbours support streaming DataFrames.
        """
        prepared = self.state.transform(with_default_split(rows), list(self.inputs))
        imputed = prepared.withColumn(
            "inputs", when(is_scorable(), impute_inputs(self.inputs))
        )
        return self.model.transform(imputed).select(*rows.columns, "score")


def _validate_inputs(inputs: Sequence[str]) -> list[str]:
    if not inputs or set(inputs) - set(ALL_FEATURES):
        raise ValueError(f"inputs must be among {', '.join(ALL_FEATURES)}")
    return list(dict.fromkeys(inputs))


@contextmanager
def _prepare_training_data(
    leads: DataFrame, state: FeatureState, inputs: Sequence[str]
) -> Iterator[tuple[DataFrame, dict[str, float]]]:
    """Yield cached training rows and the means used to impute their missing inputs."""
    prepared = state.transform(leads, inputs).select(
        "split", "id", "response", "inputs"
    )
    with cached(prepared):
        means = input_means(prepared)
        yield prepared.withColumn("inputs", impute_inputs(means)), means
