import pytest

from opslens.llm.files import arrow_uri


@pytest.mark.parametrize("uri, arrow", [
    ("s3a://bucket/a/b", "s3://bucket/a/b"), ("dbfs:/a/b", "file:///dbfs/a/b"), ("dbfs:///a/b", "file:///dbfs/a/b"), ("file:/a", "file:///a"),
    ("file:///a", "file:///a"), ("/a/b", "/a/b"), ("hdfs://node:8020/a", "hdfs://node:8020/a")])
def test_spark_locations_become_arrow_locations(uri, arrow):
    assert arrow_uri(uri) == arrow
