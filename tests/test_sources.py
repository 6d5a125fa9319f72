"""Tests for reading source files. The malformed files are synthetic."""

import json
from random import Random

import pytest

from tests import brute_force
from tests.building import frame
from tests.comparing import assert_same_rows
from tillhouse.queries.files import read_catalog_csv
from tillhouse.schemas import FILE_ARCHIVE_SCHEMA
from tillhouse.session import default_settings

HEADER = "product_id,product_name,category,price"


def decode_texts(spark, decoder, *texts):
    return decoder(frame(spark, enumerate(texts), "file int, file_text string"))


@pytest.fixture(params=["one_block", "many_blocks"])
def either_way(request, spark):
    """Run a test twice: with each file in one block, and with all but the smallest files split into several."""
    settings = (
        {"spark.sql.files.maxPartitionBytes": "150"}
        if request.param == "many_blocks"
        else {}
    )
    with default_settings(spark, settings):
        yield


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_read_catalog_csv_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (file_id, *record)
        for file_id, _, text in brute_force.table(data_dir, "catalog_files")
        for record in brute_force.catalog_records(text)
    ]
    assert_same_rows(read_catalog_csv(spark, data_dir).collect(), expected)
