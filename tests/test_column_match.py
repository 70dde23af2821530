"""Columns of feed files recognised by their values."""

import pytest

from saleslens.plans.column_match import match_feed_columns
from saleslens.sources.schema import RAW_NAMES
from saleslens.sources.tables import read_feed_files, read_raw_sales
from tests.conftest import data_dir

# These three hold the same kind of values.
ALIKE = {"Connectivity_Score", "Amenity_Score", "Locality_Infra_Score"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_columns_are_found_without_their_names(spark, folder):
    files = [r.asDict() for r in read_feed_files(spark, data_dir(folder)).collect()]
    headers = {}
    for file in files:
        header, rest = file["content"].lstrip("﻿").split("\n", 1)
        headers[file["file_name"]] = names = header.rstrip("\r").split(",")
        file["content"] = ",".join(f"field {i}" for i in range(len(names))) + "\n" + rest
    schema = read_feed_files(spark, data_dir(folder)).schema
    extra = [
        files[0] | {"file_name": "copy"},
        files[0] | {"file_name": "no records", "content": "a,b\n"},
        files[0] | {"file_name": "no content", "content": ""},
        files[0] | {"file_name": "other", "content": "x,y\nzz-top,\nqq-stop,NA\n"},
    ]
    made = spark.createDataFrame([tuple(f[c] for c in schema.names) for f in files + extra], schema)
    found = {}
    for r in match_feed_columns(read_raw_sales(spark, data_dir(folder)), made).collect():
        found.setdefault(r["file_name"], {})[r["position"]] = r["Proposed_Column"]
    assert found.pop("copy") == found[files[0]["file_name"]]
    assert found.pop("no records") == found.pop("other") == {1: None, 2: None}
    right = []
    for name, columns in found.items():
        proposed = [c for c in columns.values() if c is not None]
        assert len(proposed) == len(set(proposed)) and sorted(columns) == list(range(1, len(headers[name]) + 1))
        right += [columns[i] == (h if h in RAW_NAMES else None) for i, h in enumerate(headers[name], 1) if h not in ALIKE]
    assert sum(right) >= 0.95 * len(right)
