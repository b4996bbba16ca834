from lakeaudit.operators.catalog import schema_catalog
from lakeaudit.operators.classifier import fit_pii_classifier, labelled_columns, score_columns
from lakeaudit.sources.tables import BUSINESS_TABLES, read_tables
from tests.conftest import data_dir


def test_classifier_learns_phone_columns_from_values(spark):
    tables = read_tables(spark, data_dir("sf0.01"), BUSINESS_TABLES)
    labelled = labelled_columns(tables)
    labels = {(r["table_name"], r["column_name"]): r["label"] for r in labelled.collect()}
    assert labels[("gift_receipts", "telephone")] == 1.0     # phone-like values, no keyword
    assert labels[("exchange_rates", "EURtoCYP")] == 0.0
    model = fit_pii_classifier(labelled)
    # Made-up footer rows of two lake columns not seen in training.
    cols = spark.createDataFrame([
        ("tel_portable", "StringType", "0612345678", "0799999999"),
        ("contact", "StringType", "a.b@x.fr", "z@y.com"),
        ("order_date", "DateType", "2018-01-01", "2022-12-31")],
        "column_name string, data_type string, min_value string, max_value string")
    scores = {r["column_name"]: r["score"] for r in score_columns(model, cols).collect()}
    assert scores["tel_portable"] > 0.5 > scores["order_date"]
    assert scores["contact"] > 0.5
    # Most lakes keep no statistics of texts, so names alone have to do.
    flagged = {"email": True, "email_hash": True, "mobile_number": True, "nom": True, "prenom": True, "name": True,
               "telephone": True, "channel": False, "code_caisse": False, "ldm_filename": False, "entrepot": False}
    bare = spark.createDataFrame([(n, "StringType", None, None) for n in flagged] +
                                 [("nombre_unites", "IntegerType", "11", "98")], cols.schema)
    assert {r.column_name: r.predicted for r in score_columns(model, bare).collect()} == flagged | {"nombre_unites": False}
