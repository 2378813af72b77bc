"""Test helpers for building small DataFrames and comparing results."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from demandlab.runtime import create_small_dataframe

TABLES = ("trips", "trip_feed", "loose_trips", "forecast_log", "studies", "study_zones")
START = datetime(2024, 1, 1)
TRIP_COLUMNS = (
    "tpep_pickup_datetime timestamp_ntz, pulocationid bigint, "
    "trip_distance double, fare_amount double, total_amount double"
)


def hour(offset: int) -> datetime:
    return START + timedelta(hours=int(offset))


def make_panel(spark, counts_by_zone: dict) -> DataFrame:
    """Build a panel from each zone's hourly counts, starting at ``START``. Zero counts are omitted."""
    rows = [
        (zone, hour(offset), int(count), 2.0, 10.0, 12.0)
        for zone, counts in counts_by_zone.items()
        for offset, count in enumerate(counts)
        if count
    ]
    return create_small_dataframe(
        spark,
        rows[::-1],
        "pickup_zone bigint, pickup_hour timestamp_ntz, demand_count bigint, "
        "avg_trip_distance double, avg_fare double, avg_total_amount double",
    )


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table().to_pandas()


def _sort_rows(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    pdf = to_pandas(df) if isinstance(df, DataFrame) else df
    pdf = pdf.assign(
        **{name: pdf[name].map(repr) for name in pdf.select_dtypes(object)}
    )
    columns_floats_last = sorted(pdf, key=lambda name: pdf[name].dtype.kind == "f")
    return pdf.sort_values(columns_floats_last, ignore_index=True)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=tolerance, atol=tolerance
    )


def write_parts(table: pa.Table, output_dir: Path, n_parts: int, only=None) -> str:
    """Split a table into ``n_parts`` contiguous part files and write those in ``only`` (default: all)."""
    output_dir.mkdir(exist_ok=True)
    for part_index, row_indices in enumerate(
        np.array_split(np.arange(len(table)), n_parts)
    ):
        if only is None or part_index in only:
            # Write, then rename, so a running stream never reads a partial file.
            pq.write_table(table.take(row_indices), output_dir / "_arriving")
            (output_dir / "_arriving").rename(output_dir / f"part-{part_index}.parquet")
    return str(output_dir)


def get_data_file_mtimes(table_dir) -> dict[str, int]:
    """Return the modification time of each Parquet file in a table's date partitions."""
    data_files = Path(table_dir).glob("*=*/*.parquet")
    return {
        str(path.relative_to(table_dir)): path.stat().st_mtime_ns for path in data_files
    }


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def fail_once(monkeypatch, target, method_name: str, after: bool) -> None:
    """Simulate an interrupted job by making a method's next call raise, before or after it runs."""
    original = getattr(target, method_name)

    def interrupt(*args):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, method_name, interrupt)
