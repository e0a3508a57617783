"""Model snapshots: all state needed for scoring, serialised as a single JSON document."""

import json
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

import numpy as np

from blotterflow.errors import BlotterflowError, IncompleteSnapshot, NotFinite
from blotterflow.kernels.scores import Scorer
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.clusters import Clusters
from blotterflow.models.linear import LinearModel
from blotterflow.models.moments import Moments
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.schema import FEATURES

Model = GaussianBayes | LinearModel | Clusters

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (GaussianBayes, LinearModel, Clusters, Moments)
}


@dataclass(frozen=True)
class Snapshot:
    """One version of the models, with the vocabularies and settings used to train them.

    A model that has not seen enough rows to initialise is stored as None. For models trained on
    the labelled stream, ``last_batch_id`` is the last batch they were trained on and
    ``trigger_no`` is the last trigger whose records had arrived by then. ``parent`` is the model
    version before that batch.
    """

    version: int
    vocabularies: Vocabularies
    models: Mapping[str, Model | None]
    notes: Mapping[str, object] = field(default_factory=dict)
    last_batch_id: int | None = None
    trigger_no: int = -1
    parent: int | None = None

    def require(self, names: Iterable[str]) -> None:
        """Raise ``IncompleteSnapshot`` if any of the named models is missing."""
        missing = [name for name in names if name not in self.models]
        if missing:
            raise IncompleteSnapshot(
                f"version {self.version} lacks {', '.join(missing)}"
            )

    def only(self, names: Iterable[str]) -> "Snapshot":
        """Return a copy containing only the named models."""
        return replace(self, models={name: self.models[name] for name in names})

    def scorers(self, names: Iterable[str] | None = None) -> dict[str, Scorer | None]:
        """Return each model's scorer. Clustering models predict the nearest cluster's index."""
        models = {name: self.models.get(name) for name in names or self.models}
        return {name: model and model.scorer() for name, model in models.items()}

    def to_json(self) -> str:
        """Serialise to plain JSON that round-trips exactly and is safe to load from any source."""
        document = {
            "version": self.version,
            "features": FEATURES,
            "vocabularies": asdict(self.vocabularies),
            "models": {
                name: _to_serializable(model) for name, model in self.models.items()
            },
            "notes": self.notes,
            "last_batch_id": self.last_batch_id,
            "trigger_no": self.trigger_no,
            "parent": self.parent,
        }
        try:
            return json.dumps(document, allow_nan=False)
        except ValueError:
            raise NotFinite(
                f"version {self.version} holds a number that is not finite"
            ) from None

    @classmethod
    def from_json(cls, text: str) -> "Snapshot":
        document = json.loads(text)
        features = tuple(document.pop("features"))
        if features != FEATURES:
            raise BlotterflowError(
                f"the snapshot has other features: {', '.join(features)}"
            )
        terms_by_field = {
            name: tuple(terms) for name, terms in document["vocabularies"].items()
        }
        models = {
            name: _from_serializable(model)
            for name, model in document["models"].items()
        }
        return cls(
            **document
            | {"vocabularies": Vocabularies(**terms_by_field), "models": models}
        )


def as_classifiers(
    models: Mapping[Hashable, Model | None],
) -> dict[Hashable, Scorer | None]:
    """Return each model's label scorer. Clustering models predict the cluster's majority label."""
    return {
        name: (
            model.majority_scorer()
            if isinstance(model, Clusters)
            else model and model.scorer()
        )
        for name, model in models.items()
    }


def _to_serializable(value: object) -> object:
    kind = type(value).__name__
    if kind in _MODEL_CLASSES:
        return {"kind": kind} | {
            name: _to_serializable(attr) for name, attr in vars(value).items()
        }
    return value.tolist() if isinstance(value, np.ndarray) else value


def _from_serializable(value: object) -> object:
    if isinstance(value, dict):
        attrs = {name: _from_serializable(attr) for name, attr in value.items()}
        return _MODEL_CLASSES[attrs.pop("kind")](**attrs)
    return np.array(value) if isinstance(value, list) else value
