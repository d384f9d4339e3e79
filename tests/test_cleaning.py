"""Tests for the cleaning pipeline and its individual steps. The dirty values are synthetic."""

import json
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.support import column, rows
from touchline.operators import column_types, columns
from touchline.runtime import create_local_df
from touchline.sources.csv_tables import read_csv_table


@pytest.fixture(scope="module")
def dirty(spark):
    """Return a DataFrame in which each column exercises a different cleaning code path."""
    records = [
        (
            i,
            i if i % 20 == 0 else None,
            f"img/{i}",
            "free" if i % 10 == 0 else f"EUR {i * i},000",
            "unknown" if i % 9 == 0 else "2020-01-02",
            f"  state \t{'ab'[i % 3 % 2]} " if i % 7 else None,
            float(i) if i % 6 else float("nan"),
            1.0 if i % 20 == 0 else None,
            99 if i == 1 else 1,
            float(i) if i % 5 else None,
        )
        for i in range(201)
    ]
    schema = """row_id bigint, agent_id bigint, image_url string, fee string, signed_date string,
        status string, amount double, bonus double, flat bigint, days_missed double"""
    return create_local_df(spark, records, schema)


def test_parse_dates_accepts_additional_formats(spark):
    df = create_local_df(
        spark, zip(["2020-03-01", "02/03/2020", "soon"]), "end_date string"
    )
    parsed_df = column_types.parse_dates(df, formats=["dd/MM/yyyy"])
    assert column(parsed_df, "end_date") == [date(2020, 3, 1), date(2020, 3, 2), None]
