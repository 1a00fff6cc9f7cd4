"""Ingest of JSON submissions on built texts."""

from claimforge.sources.submissions import ingest_submissions

# Texts made up for the test: two whole records, one of them sent twice, records that
# lack a required value, a text that was cut off, an empty one and none at all.
WHOLE = '{"id": 1, "claim_id": "C1", "facility_id": " F1", "line_items": [{"line_number": 1, "units": 2}, {"line_number": 2}, null]}'
NO_LINES = '{"id": 2, "claim_id": "C2", "facility_id": "F2"}'
TEXTS = [WHOLE, NO_LINES, NO_LINES, '{"id": 3, "claim_id": " ", "facility_id": "F3", "line_items": [{"line_number": 1}]}',
         '{"claim_id": "C4", "id": 4}', '{"id": 5, "claim_id": "C5", "facil', "", None]


def test_submissions_are_read_once_and_staged(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string").mapInArrow(counted, "text string")
    out = ingest_submissions(texts, str(tmp_path)).collect()
    assert read.value == len(TEXTS)
    assert sorted(map(tuple, out), key=str) == sorted([
        (1, "C1", " F1", 3, "parsed"), (2, "C2", "F2", 0, "parsed"), (2, "C2", "F2", 0, "parsed"), (3, None, None, None, "quarantined"),
        (None, None, None, None, "quarantined"), (5, None, None, None, "quarantined"), (None, None, None, None, "quarantined"),
        (None, None, None, None, "quarantined")], key=str)

    def staged(name, *columns):
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").select(*columns).collect()), key=str)

    assert staged("staging/claims", "id", "claim_id") == [(1, "C1"), (2, "C2"), (2, "C2")]
    assert staged("staging/claim_lines", "claim_id", "line_number", "units") == [(1, 1, 2), (1, 2, None), (1, None, None)]
    assert staged("quarantine", "raw") == sorted([(t,) for t in TEXTS[3:]], key=str)


def test_no_submissions(spark, tmp_path):
    assert ingest_submissions(spark.createDataFrame([], "text string"), str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/staging/claims").count() == 0
