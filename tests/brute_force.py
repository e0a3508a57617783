"""Naive reference implementations of the jobs. They share no logic with the library."""

import json
import math
import re
from datetime import datetime
from functools import cache
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from blotterflow.schema import FEATURES, LABELLED, UNLABELLED, Layout

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?", re.ASCII
)
_KEYS = ["record_id", "line_id", "record_no", "id", "batch_id"]


class JsonMembers(list):
    """A JSON object stored as a list of key-value pairs to preserve duplicate keys."""


def parse_members(payload: str) -> JsonMembers | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload, object_pairs_hook=JsonMembers, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, JsonMembers) else None


def to_builtin(value: object) -> object:
    if isinstance(value, JsonMembers):
        return {key: to_builtin(item) for key, item in value}
    return [to_builtin(item) for item in value] if isinstance(value, list) else value


def parse_record(member: object, layout: Layout) -> dict | None:
    """Map a JSON member's values to the layout's field names, or return None if it is malformed."""
    if not isinstance(member, JsonMembers):
        return None
    raw_fields, fields = to_builtin(member), {}
    for position, field in enumerate(layout.fields):
        value = raw_fields.get(f"feature{position}")
        if value is not None and field in ("x", "y"):
            if type(value) not in (int, float):
                return None
            value = float(value)
        elif value is not None and not isinstance(value, str):
            value = json.dumps(value, separators=(",", ":"))
        fields[field] = value
    return fields


def parse_timestamp(text: str | None) -> datetime | None:
    if text is None or not _TIMESTAMP_PATTERN.fullmatch(text.strip(" ")):
        return None
    try:
        return datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def codes(data_dir: str, vocabulary: str) -> dict[str, int]:
    rows = table(data_dir, "vocabularies")
    return {row["term"]: row["code"] for row in rows if row["vocabulary"] == vocabulary}


def n_classes(data_dir: str) -> int:
    return len(codes(data_dir, "category"))


@cache
def usable(data_dir: str, name: str = "labelled_records") -> pd.DataFrame:
    """Return the keys, label and features of the valid records in a table or stream."""
    layout = LABELLED if name in ("labelled_records", "train_lines") else UNLABELLED
    rows = table(data_dir, name)
    if name.endswith("_lines"):
        rows = [
            line | {"record_no": record_no} | fields
            for line in rows
            for record_no, (_, member) in enumerate(
                parse_members(line["payload"]) or []
            )
            if (fields := parse_record(member, layout))
        ]
    labels, weekdays, districts = (
        codes(data_dir, v) for v in ("category", "weekday", "district")
    )
    valid_rows = []
    for row in rows:
        if time := parse_timestamp(row["occurred_at"]):
            label = labels.get(row["category"]) if layout is LABELLED else -1
            categoricals = [
                weekdays.get(row["weekday"]),
                districts.get(row["district"]),
            ]
            values = [
                label,
                *categoricals,
                row["x"],
                row["y"],
                time.hour,
                time.month,
                time.year,
            ]
            if all(value is not None and math.isfinite(value) for value in values):
                valid_rows.append([row.get(key) for key in _KEYS] + values)
    return pd.DataFrame(valid_rows, columns=[*_KEYS, "label", *FEATURES])


def count_well_formed(data_dir: str) -> pd.Series:
    """Count well-formed records per batch of the labelled stream, omitting batches with none."""
    return pd.Series(
        line["batch_id"]
        for line in table(data_dir, "train_lines")
        for _, member in parse_members(line["payload"]) or []
        if parse_record(member, LABELLED)
    ).value_counts()


def to_feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return df[list(FEATURES)].to_numpy(dtype=float)


def standardized(df: pd.DataFrame, like: pd.DataFrame | None = None) -> pd.DataFrame:
    reference = to_feature_matrix(df if like is None else like)
    stddevs = np.where(np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf)
    scaled = (to_feature_matrix(df) - reference.mean(axis=0)) / stddevs
    return df.assign(**dict(zip(FEATURES, scaled.T, strict=True)))


def split_by_key(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    digests = df.record_id.map(
        lambda record_id: md5(f"0:{record_id}".encode()).hexdigest()
    )
    is_holdout = digests.map(lambda digest: int(digest[:8], 16) % 100 < 20)
    return df[~is_holdout], df[is_holdout]


def majority_class_share(df: pd.DataFrame) -> float:
    return df.label.value_counts(normalize=True).max()


def bayes_predictions(
    train_df: pd.DataFrame, test_df: pd.DataFrame, omit: str = ""
) -> np.ndarray:
    smoothing = max(1e-4 * to_feature_matrix(train_df).var(axis=0).max(), 1e-12)
    labels, scores = [], []
    for label, class_df in train_df.groupby("label"):
        means = to_feature_matrix(class_df).mean(axis=0)
        variances = to_feature_matrix(class_df).var(axis=0) + smoothing
        nll_terms = (
            np.log(2 * np.pi * variances)
            + (to_feature_matrix(test_df) - means) ** 2 / variances
        )
        nll_terms = nll_terms[:, [feature != omit for feature in FEATURES]]
        labels.append(label)
        scores.append(np.log(len(class_df) / len(train_df)) - nll_terms.sum(axis=1) / 2)
    return np.array(labels)[np.argmax(scores, axis=0)]


def bayes_accuracy(
    train_df: pd.DataFrame, test_df: pd.DataFrame, omit: str = ""
) -> float:
    return np.mean(bayes_predictions(train_df, test_df, omit) == test_df.label)


def run_epoch(
    rule: str, df: pd.DataFrame, weights: np.ndarray, step: int
) -> list[np.ndarray]:
    """Return the weights after each row's update, with the intercepts in the last column."""
    history = []
    for t, (x, label) in enumerate(
        zip(to_feature_matrix(df), df.label, strict=True), step
    ):
        w, b = weights[:, :-1], weights[:, -1]
        signs = np.where(np.arange(len(w)) == label, 1, -1)
        margins = signs * (w @ x + b)
        if rule == "sgd":
            rate = 10_000 / (1_000 + t)
            w = (1 - 0.0001 * rate) * w
            step_sizes = np.where(margins <= 1, rate, 0)
        else:
            step_sizes = (
                np.clip((1 - margins) / (x @ x), 0, 1) if x.any() else 0 * margins
            )
        weights = np.column_stack(
            [w + np.outer(step_sizes * signs, x), b + step_sizes * signs]
        )
        history.append(weights)
    return history


def train_by_record_id(rule: str, df: pd.DataFrame, n_labels: int) -> np.ndarray:
    weights, step = np.zeros((n_labels, len(FEATURES) + 1)), 0
    for _, batch in standardized(df).sort_values("record_id").groupby("batch_id"):
        n_shards = math.ceil(len(batch) / 1_000)
        shards = [shard for _, shard in batch.groupby(batch.record_id % n_shards)]
        weights = sum(
            len(s) * run_epoch(rule, s, weights, step)[-1] for s in shards
        ) / len(batch)
        step += max(map(len, shards))
    return weights


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])
    return distances.argmin(axis=0), distances.min(axis=0)


def median_seeding_cost(points: np.ndarray, k: int) -> float:
    """Return the median sum of squared distances over repeated standard k-means++ seedings."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(11):
        distances = ((points - rng.choice(points)) ** 2).sum(axis=1)
        for _ in range(k - 1):
            centre = rng.choice(points, p=distances / distances.sum())
            distances = np.minimum(distances, ((points - centre) ** 2).sum(axis=1))
        costs.append(distances.sum())
    return np.median(costs)


def load_latest_saved(data_dir: str, name: str) -> pd.DataFrame:
    versions = table(data_dir, "model_versions")
    latest_id = max(row["version_id"] for row in versions if row["is_committed"])
    return pd.DataFrame(
        row for row in table(data_dir, name) if row["version_id"] == latest_id
    )
