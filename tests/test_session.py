import os
import time
from urllib.parse import urlparse

import pytest

from dayloom.session import prepare, stored


def test_stored_rows_are_removed_after_use(spark):
    ids = spark.range(5)
    with pytest.raises(InterruptedError), stored(ids, "ids") as rows:
        folder = os.path.dirname(urlparse(rows.inputFiles()[0]).path)
        assert os.path.isdir(folder) and sorted(r.id for r in rows.collect()) == [0, 1, 2, 3, 4]
        raise InterruptedError
    assert not os.path.exists(folder)


def test_shuffled_rows_go_when_a_query_ends(spark):
    prepare(spark)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return disk.getAllFiles().mkString("\n").count("/shuffle_")

    held = shuffled()
    spark.range(1000).repartition(3, "id").write.format("noop").mode("overwrite").save()
    end = time.monotonic() + 20  # they are removed in the background
    while shuffled() > held and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= held
