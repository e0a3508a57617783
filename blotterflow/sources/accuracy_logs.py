"""Parsing of accuracy logs from past training runs: no header, four accuracies per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import with_columns_evaluated_once
from blotterflow.functions.numbers import DECIMAL_PATTERN
from blotterflow.schema import MODELS

ACCURACIES_DDL = ", ".join(f"{model} double" for model in MODELS)
LOG_DDL = (
    f"run_id bigint, line_no int, batch_size int, is_valid boolean, {ACCURACIES_DDL}"
)
LOG_KEY = ("run_id", "line_no")

_PADDING = " \t\r"
_LINE_PATTERN = ",".join(
    [rf"[{_PADDING}]*+{DECIMAL_PATTERN}[{_PADDING}]*+"] * len(MODELS)
)


def with_accuracies(lines_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the accuracy columns, which are null unless the payload is four numbers in [0, 1]."""
    cleaned_csv = F.when(
        F.col("payload").rlike(rf"^{_LINE_PATTERN}\z"),
        F.translate("payload", _PADDING, ""),
    )
    accuracy_by_model = {model: F.col(f"_found.{model}") for model in MODELS}
    in_range = (F.least(*accuracy_by_model.values()) >= 0) & (
        F.greatest(*accuracy_by_model.values()) <= 1
    )
    return with_columns_evaluated_once(
        lines_df, _found=F.from_csv(cleaned_csv, ACCURACIES_DDL)
    ).select(
        *lines_df.columns,
        F.coalesce(in_range, F.lit(False)).alias("is_valid"),
        *(
            F.when(in_range, accuracy).alias(model)
            for model, accuracy in accuracy_by_model.items()
        ),
    )


def read_accuracy_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and deduplicate accuracy lines into one typed row per run and line."""
    return (
        with_accuracies(lines_df)
        .select(*LOG_KEY, "batch_size", "is_valid", *MODELS)
        .distinct()
    )
