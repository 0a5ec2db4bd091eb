"""Tables updated in place, against a plain dictionary. Rows are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratus.sources.merged import merge_rows, read_merged
from stratus.sources.stored import matching_paths, new_folder

SCHEMA = "site long, version long, value double"


def test_merges_touch_only_their_parts(spark):
    folder, r, want = new_folder(spark, "merged-test"), random.Random(1), {}
    schema = spark.createDataFrame([], SCHEMA).schema
    assert read_merged(spark, folder, schema).count() == 0
    for merge in range(6):
        sites = range(10 * merge, 10 * merge + 15)  # a part holds ten sites
        rows = [(r.choice(sites), r.randrange(5), r.choice([None, 1.5, 2.5])) for _ in range(40)]
        for site, version, value in rows:
            if site not in want or (version, value is not None, value or 0) > (want[site][0], want[site][1] is not None, want[site][1] or 0):
                want[site] = (version, value)
        before = matching_paths(spark, f"{folder}/data/*/part=*")
        for _ in range(1 + merge % 2):  # a replay changes nothing
            merge_rows(spark.createDataFrame(rows, SCHEMA), folder, ["site"], ["version"], F.floor(F.col("site") / 10))
        new = {p.rpartition("=")[2] for p in set(matching_paths(spark, f"{folder}/data/*/part=*")) - set(before)}
        assert new == {str(site // 10) for site, _, _ in rows}
        got = read_merged(spark, folder, schema).collect()
        assert {x["site"]: (x["version"], x["value"]) for x in got} == want and len(got) == len(want)
        files = {x[0].rpartition("/")[0] for x in read_merged(spark, folder, schema).select("_metadata.file_path").distinct().collect()}
        assert len(files) == len({site // 10 for site in want})  # one folder a part, however many merges
    merge_rows(spark.createDataFrame([], SCHEMA), folder, ["site"], ["version"], F.col("site"))
    assert read_merged(spark, folder, schema).count() == len(want)
