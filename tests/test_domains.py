import pytest

from fleetscope.functions import columns as C


def test_domain_edges(spark):
    df = spark.createDataFrame(
        [("a@B.example",), ("a@b@c",), ("x@",), ("noat",), (None,)], "e string")
    got = [r[0] for r in df.select(C.email_domain("e")).collect()]
    assert got == ["B.example", "b@c", "", None, None]


def test_valid_email_edges(spark):
    # Addresses below are made up for the test.
    df = spark.createDataFrame([("a@b.example",), ("a@b.technology",), (".a@b.com",),
                                ("a@b.com\n",), ("a@b.c|m",), (None,)], "e string")
    assert [r[0] for r in df.select(C.valid_email("e")).collect()] == [
        True, False, False, False, False, None]
