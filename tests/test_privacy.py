"""Privacy: encryption round trips with key rotation, keys out of plans,
masking and tokens."""

import os

from claimforge.plans import privacy


def test_encrypt_decrypt_with_rotation(spark, sf001):
    claims = spark.read.parquet(f"{sf001}/claims.parquet").limit(200)
    old, new = os.urandom(32), os.urandom(32)
    enc = privacy.encrypt_phi(spark, claims, old)
    assert not set(privacy.PHI_COLUMNS) & set(enc.columns)
    back = privacy.decrypt_phi(spark, enc, new, old).toPandas().set_index("id")
    orig = claims.toPandas().set_index("id")
    for c in privacy.PHI_COLUMNS:
        o = orig[c].map(lambda v: None if v is None else (v.isoformat() if hasattr(v, "isoformat") else v))
        assert (back[c].fillna("<null>") == o.fillna("<null>")).all(), c
    only_new = privacy.decrypt_phi(spark, enc, new).toPandas()
    assert only_new["patient_last_name"].isna().all()


def test_key_never_in_plan(spark, sf001):
    key = os.urandom(32)
    enc = privacy.encrypt_phi(spark, spark.read.parquet(f"{sf001}/claims.parquet"), key)
    text = enc._jdf.queryExecution().toString()
    assert key.hex().upper() not in text.upper()
    import base64
    assert base64.b64encode(key).decode() not in text


def test_tokens_restore_only_for_authorised_roles(spark, sf001):
    ok = privacy.phi_tokenization(spark, sf001, role="admin")
    assert ok.filter("NOT round_trip_ok").count() == 0
    denied = privacy.phi_tokenization(spark, sf001, role="analyst")
    assert denied.filter("patient_ssn IS NOT NULL").count() == 0


def test_role_view_needs_justification(spark, sf001):
    c = spark.read.parquet(f"{sf001}/claims.parquet")
    assert privacy.role_view(c, "nurse").filter("patient_ssn IS NOT NULL").count() == 0
    assert privacy.role_view(c, "nurse", "care coordination").filter("patient_ssn IS NOT NULL").count() > 0
    assert privacy.role_view(c, "analyst", "anything").filter("patient_ssn IS NOT NULL").count() == 0


def test_masking_odd_values(spark):
    import datetime as dt
    # Identifiers below are made up for the test.
    rows = [(1, "Ann", None, "Lee", "123-45-6789", "MRN12345678", dt.date(1980, 7, 9)),
            (2, "", "", "Zoë Åsa", "12", "AB", dt.date(2001, 1, 1)),
            (3, None, "M", "Ng", None, "", None)]
    df = spark.createDataFrame(rows, "id long, patient_first_name string, patient_middle_name string, "
                                     "patient_last_name string, patient_ssn string, medical_record_number string, "
                                     "patient_date_of_birth date")
    got = {r.id: r for r in privacy.mask_phi(df).collect()}
    assert (got[1].patient_first_name, got[1].patient_last_name, got[1].patient_ssn, got[1].medical_record_number) == \
        ("Patient", "0000", "XXX-XX-6789", "MRN5678")
    assert got[1].patient_date_of_birth == dt.date(1980, 1, 1)
    assert (got[2].patient_first_name, got[2].patient_middle_name, got[2].patient_last_name) == ("", "", " Åsa")
    assert (got[2].patient_ssn, got[2].medical_record_number) == ("XXX-XX-0000", "MRN0000")
    assert (got[3].patient_first_name, got[3].patient_middle_name, got[3].patient_ssn, got[3].medical_record_number) == \
        (None, "X", None, "")
    assert got[3].patient_date_of_birth is None
