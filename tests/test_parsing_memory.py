"""What enters a parsing worker together stays small, however many files there are."""

import pandas as pd

from txnspark.sources import statements as ST


def test_files_reach_python_in_small_batches(spark):
    # Made-up statement files of about 200 kB each.
    content = b"date,description,amount\n" + b"2024-01-02,coffee,-3.50\n" * 8_000
    files = spark.createDataFrame([(i, f"a/{i}.csv", len(content), bytearray(content)) for i in range(30)],
                                  "file_id long, path string, length long, content binary").coalesce(1)
    parsed = ST.parse(files, partitions=1)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch.content.map(len).sum())]})

    assert max(r["size"] for r in files.mapInPandas(sizes, "size long").collect()) <= ST.BYTES_PER_BATCH + len(content)
    assert ST.records(parsed).count() == 30 * 8_000
