"""CSV files that land one after the other, and the tables they make. All cells are made up."""

import os
import tempfile

import pytest

from riverbed.sources.landing import describe_columns, land_csv


@pytest.fixture
def land(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    prefix = os.path.basename(base).replace("-", "_").lower() + "_"

    def arrive(name, text):
        os.makedirs(os.path.join(base, "shop"), exist_ok=True)
        path = os.path.join(base, "shop", name)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        table = spark.table(land_csv(spark, path, os.path.join(base, "tables"), prefix))
        return table.dtypes, sorted(map(tuple, table.collect()), key=str)

    arrive.describe = lambda table: sorted(map(tuple, describe_columns(spark, prefix + "shop", table).collect()))
    return arrive


def test_types_come_from_the_cells(land):
    kinds, rows = land("goods.csv", 'id,name,zip,none,big\n1,"a ""b"", c",007,,9223372036854775808\n-2,N/A,10,"",1\n')
    assert kinds == [("id", "bigint"), ("name", "string"), ("zip", "string"), ("none", "string"), ("big", "string")]
    assert rows == [(-2, "N/A", "10", None, "1"), (1, 'a "b", c', "007", None, "9223372036854775808")]


def test_a_later_file_appends_and_keeps_the_types(land):
    land("goods.csv", "id,name\n1,a\n")
    assert land("goods.csv", "NAME,id\n5,2\n,\n") == ([("id", "bigint"), ("name", "string")], [(1, "a"), (2, "5"), (None, None)])
    assert land.describe("goods") == [("id", "integer", 3, 2), ("name", "text", 3, 2)]


def test_a_whole_number_column_widens_to_text(land):
    land("goods.csv", "id,size\n1,40\n2,41\n")
    kinds, rows = land("goods.csv", "id,size\n3,XL\n")
    assert kinds == [("id", "bigint"), ("size", "string")] and rows == [(1, "40"), (2, "41"), (3, "XL")]
    assert land("goods.csv", "id,size\n4,42\n")[1][-1] == (4, "42")


def test_columns_may_come_and_go(land):
    land("goods.csv", "id,note\n1,\n")
    kinds, rows = land("goods.csv", "id,colour\n2,red\n")
    assert kinds == [("id", "bigint"), ("note", "string"), ("colour", "string")]
    assert rows == [(1, None, None), (2, None, "red")]
    kinds, rows = land("goods.csv", "id,note\n3,7\n")  # the first values of a column decide its type
    assert kinds[1] == ("note", "bigint") and rows[-1] == (3, 7, None)


def test_a_header_alone_makes_an_empty_table(land):
    assert land("empty.csv", "id,name\n") == ([("id", "string"), ("name", "string")], [])
    assert land("empty.csv", "id,name\n1,a\n") == ([("id", "bigint"), ("name", "string")], [(1, "a")])
