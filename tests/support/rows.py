"""Builders for test input rows. All customers, files and requests are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohorta import schema
from cohorta.model import Scaler, SegmentModel
from cohorta.schema import FEATURES, KEY
from cohorta.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 3)


def hours_after_base(hours):
    """Return the timestamp ``hours`` after ``BASE_TIME``, which is a Monday at 00:00."""
    return BASE_TIME + timedelta(hours=hours)


def usage(key, **values):
    return {KEY: key, **dict.fromkeys(schema.USAGE.names[1:], 1.0), **values}


def profile(key, **values):
    defaults = {
        field.name: 2 if field.dataType.typeName() == "integer" else Decimal("2.50")
        for field in schema.PROFILES
    }
    return {**defaults, KEY: key, **values}


def commercial(key, **values):
    return (
        dict(zip(schema.COMMERCIAL.names, (key, "Premium", 80.0, 0.0, "Tablet")))
        | values
    )


def sources(keys):
    """Build three valid source tables with the same customer keys, as keyword arguments for ``write_tables``."""
    return {
        "customer_usage": [usage(key) for key in keys],
        "customer_profiles": [profile(key) for key in keys],
        "customer_commercial": [commercial(key) for key in keys],
    }


def to_csv_text(records):
    return (
        "\n".join(
            [
                ",".join(records[0]),
                *(",".join(map(str, record.values())) for record in records),
            ]
        )
        + "\n"
    )


def make_source_file(file_id, source_name, csv_text, delivery_id=None, exported=0):
    delivery_id = file_id if delivery_id is None else delivery_id
    return dict(
        zip(
            schema.SOURCE_FILES.names,
            (
                file_id,
                delivery_id,
                source_name,
                hours_after_base(exported),
                BASE_TIME,
                csv_text,
            ),
        )
    )


def make_response_body(records):
    return json.dumps({schema.RECORDS_FIELD: records})


def make_response(response_id, body, delivery_id=None, attempt_no=1, status=200):
    delivery_id = response_id if delivery_id is None else delivery_id
    return dict(
        zip(
            schema.API_RESPONSES.names,
            (response_id, delivery_id, attempt_no, BASE_TIME, status, body),
        )
    )


def make_request_body(**values):
    """Build a valid request body in which unspecified features default to 0."""
    return json.dumps(dict.fromkeys(FEATURES, 0) | values)


def make_request(request_id, body, key=None, sent=0, channel="app"):
    return dict(
        zip(
            schema.SCORING_REQUESTS.names,
            (
                request_id,
                key,
                channel,
                hours_after_base(sent),
                hours_after_base(sent + 1),
                body,
            ),
        )
    )


def make_spend_model(*spends, model_id=1, saved=0):
    """Build a model with an identity scaler and centroids that differ only in monthly spend."""
    centroids = np.zeros((len(spends), len(FEATURES)))
    centroids[:, FEATURES.index("gasto_mensual")] = spends
    scaler = Scaler(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    return SegmentModel(
        scaler, centroids, np.eye(2, len(FEATURES)), model_id, hours_after_base(saved)
    )


def model_row(model):
    arrays = (model.scaler.means, model.scaler.scales, model.centroids, model.axes)
    return dict(
        zip(
            schema.SAVED_MODELS.names,
            (model.model_id, model.saved_at, *(array.tolist() for array in arrays)),
        )
    )


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, records):
    """Create a DataFrame from records using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(data_dir, part=0, **tables):
    """Write each table's records as a Parquet part file under ``data_dir`` and return that directory."""
    for table_name, records in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, records), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def make_points_df(spark, points, num_partitions=3, **extra_columns):
    """Return a DataFrame with a key and feature columns ``x0``, ``x1``, ..., along with the feature names."""
    points = np.asarray(points, dtype=float)
    features = {f"x{i}": points[:, i] for i in range(points.shape[1])}
    table = pa.table({KEY: np.arange(len(points)), **features, **extra_columns})
    return spark.createDataFrame(table).repartition(num_partitions), tuple(features)


def make_blobs(sizes, dimensions=4, seed=0):
    """Generate well-separated Gaussian clusters of the given sizes and return the points and their labels."""
    labels = np.repeat(np.arange(len(sizes)), sizes)
    noise = np.random.default_rng(seed).normal(size=(len(labels), dimensions))
    return 12 * np.eye(len(sizes), dimensions)[labels] + noise, labels
