"""Stock item catalogue jobs against reference SQL, plus JSON edge cases."""

import pytest


def test_json_value_edge_cases(spark):
    from pyspark.sql import functions as F
    from orderloom.functions import json as J
    rows = [('{"k": [1]}',), ('{"k": {}}',), ('{"k": null}',), ('{"K": "x"}',), ('{"k": "[1]"}',),
            ('{"k": 12}',), ('{"k": true}',), ('{"k": "a\\u00e9 "}',), ('[{"k": 1}]',), ("",), ("{",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(J.scalar_text(J.get(J.parse(F.col("t")), J.key_path("k")))).collect()]
    assert got == [None, None, None, None, "[1]", "12", "true", "aé ", None, None, None, None]
