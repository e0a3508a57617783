"""Feature names, model names and the two record layouts shared by all jobs."""

from dataclasses import dataclass, replace

FEATURES = ("weekday", "district", "x", "y", "hour", "month", "year")
FEATURES_DDL = ", ".join(f"{feature} double" for feature in FEATURES)
WEIGHTS = (*(f"w_{feature}" for feature in FEATURES), "intercept")
WEIGHTS_DDL = ", ".join(f"{weight} double" for weight in WEIGHTS)

COORDINATES = ("x", "y")
CODED_FIELDS = ("category", "weekday", "district")
FREE_TEXT_FIELDS = ("description", "resolution", "address")

# Gaussian naive Bayes, hinge-loss SGD and passive-aggressive; MODELS adds mini-batch k-means.
CLASSIFIERS = ("nb", "sgd", "pac")
MODELS = (*CLASSIFIERS, "mbk")
CLASSIFIERS_DDL = ", ".join(f"{name} double" for name in CLASSIFIERS)

# Key columns that identify a record in a stored table and in a line stream, respectively.
TABLE_KEY = ("record_id",)
STREAM_KEY = ("line_id", "record_no")


@dataclass(frozen=True)
class Layout:
    """Schema of one record type: the fields ``sent``, in order, and those ``skipped`` on read.

    The wire format names fields by position (``feature0``, ``feature1`` and so on), so the same
    wire name refers to different fields in the two streams.
    """

    source: str
    sent: tuple[str, ...]
    skipped: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(field for field in self.sent if field not in self.skipped)

    @property
    def coded_fields(self) -> tuple[str, ...]:
        return tuple(field for field in CODED_FIELDS if field in self.fields)

    @property
    def types(self) -> dict[str, str]:
        return {
            field: "double" if field in COORDINATES else "string"
            for field in self.fields
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{field} {data_type}" for field, data_type in self.types.items()
        )

    @property
    def wire_names(self) -> dict[str, str]:
        return {field: f"feature{self.sent.index(field)}" for field in self.fields}

    @property
    def wire_types(self) -> dict[str, str]:
        return {
            self.wire_names[field]: data_type for field, data_type in self.types.items()
        }

    def without_free_text(self) -> "Layout":
        """Return a copy that skips the free-text fields, which the models do not use."""
        return replace(self, skipped=FREE_TEXT_FIELDS)


LABELLED = Layout(
    "train",
    (
        "occurred_at",
        "category",
        "description",
        "weekday",
        "district",
        "resolution",
        "address",
        "x",
        "y",
    ),
)
UNLABELLED = Layout(
    "score", ("id", "occurred_at", "weekday", "district", "address", "x", "y")
)
