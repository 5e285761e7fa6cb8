"""Batch jobs over the request log. Each body is parsed once, and an invalid request never fails a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohorta.model import SegmentModel
from cohorta.operators.requests import validate_requests, score, deduplicate_requests
from cohorta.runtime import run_concurrently, scratch_tables, materialize, write_table
from cohorta.schema import FEATURES, KEY, REJECTED, SCORED


def _write_accepted_and_rejected(
    validated_df: DataFrame,
    columns: Sequence[str],
    accepted_path: str,
    rejected_path: str,
) -> tuple[DataFrame, DataFrame]:
    with scratch_tables():
        df = materialize(
            validated_df.selectExpr(
                "accepted", *dict.fromkeys([*columns, *REJECTED.names])
            ),
            "checked-requests",
        )
        accepted_df, rejected_df = run_concurrently(
            df.sparkSession,
            lambda: write_table(
                deduplicate_requests(df.filter("accepted").selectExpr(*columns)),
                accepted_path,
            ),
            lambda: write_table(
                deduplicate_requests(
                    df.filter("NOT accepted").selectExpr(*REJECTED.names)
                ),
                rejected_path,
            ),
        )
    return accepted_df, rejected_df


def run_request_validation(
    requests: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the ``accepted`` (typed features) and ``refused`` (bodies and invalid fields) tables."""
    columns = ["request_id", KEY, "channel", "requested_at", "logged_at", *FEATURES]
    return _write_accepted_and_rejected(
        validate_requests(requests),
        columns,
        f"{output_dir}/accepted",
        f"{output_dir}/refused",
    )


def run_scoring(
    requests: DataFrame, model: SegmentModel, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the ``scored`` (cluster assignments) and ``refused`` (bodies and invalid fields) tables."""
    scored_df = score(validate_requests(requests, model.scaler.features), model)
    return _write_accepted_and_rejected(
        scored_df, SCORED.names, f"{output_dir}/scored", f"{output_dir}/refused"
    )
