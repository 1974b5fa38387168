import os
from urllib.parse import urlparse

from orderloom.session import cut_lineage, discard_staged


def test_staged_tables_can_be_deleted_one_by_one(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    gone, kept = (cut_lineage(spark.range(10).repartition(2, "id")) for _ in range(2))
    assert spark.conf.get(setting) == before
    folder = os.path.dirname(urlparse(gone.inputFiles()[0]).path)
    discard_staged(gone)
    assert not os.path.exists(folder) and kept.count() == 10
