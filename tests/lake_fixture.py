"""A small made-up lake listing and footer table with the awkward cases."""

from datetime import datetime

H = "hdfs://nn.test:8020"
A = f"{H}/projects/alpha/data/clean"
B = f"{H}/projects/beta/data/clean"

LISTING = [
    (f"{A}/contacts/data/ldm_process_date=2021-01-01/part-0.parquet", 100, datetime(2021, 1, 1)),
    (f"{A}/contacts/data/ldm_process_date=2021-01-03/part-0.parquet", 100, datetime(2022, 9, 1)),
    (f"{A}/contacts/data/ldm_process_date=2021-01-05/part-0.parquet", 10, datetime(2021, 1, 5)),
    (f"{A}/contacts/data/ldm_process_date=2021-01-03/part-0.parquet", 100, datetime(2022, 9, 1)),
    (f"{A}/contacts/data/_SUCCESS", 0, datetime(2021, 1, 5)),
    (f"{A}/contacts/data/_temporary/0/part-9.parquet", 50, datetime(2021, 1, 5)),
    (f"{A}/contacts/data/ldm_process_date=2021-01-01/.part-0.parquet.crc", 8, datetime(2021, 1, 1)),
    (f"{A}/receipts/data/part-0.parquet", 70, datetime(2020, 5, 1)),
    (f"{A}/receipts/data/part-1.PARQUET", 70, datetime(2020, 5, 1)),
    (f"{A}/daily exports/part-0.parquet", 30, datetime(2020, 1, 1)),
    (f"{A}/daily exports/part-1.parquet", 0, datetime(2020, 1, 1)),
    (f"{A}/loose.parquet", 40, datetime(2019, 1, 1)),
    (f"{A}/notes.txt", 5, datetime(2019, 1, 1)),
    (f"{B}/archive/vendors/data/part-0.parquet", 60, datetime(2022, 1, 1)),
    (f"{B}/stock/part-0.parquet", 20, datetime(2019, 1, 1)),
    (f"{B}/broken/part-0.parquet", 33, datetime(2019, 1, 1)),
]


def footer(path, cols, n=10, max_date=None):
    out = []
    for i, (name, dtype) in enumerate(cols):
        mx = max_date if name == "ldm_process_date" else None
        out.append((path, i, name, dtype, True, n, 0, None, mx))
    return out


FOOTERS = (
    footer(f"{A}/contacts/data/ldm_process_date=2021-01-01/part-0.parquet",
           [("email", "StringType"), ("mobile_number", "StringType")])
    + footer(f"{A}/contacts/data/ldm_process_date=2021-01-03/part-0.parquet",
             [("email", "StringType"), ("mobile_number", "StringType"), ("Email", "StringType")])
    + footer(f"{A}/contacts/data/ldm_process_date=2021-01-05/part-0.parquet",
             [("email", "StringType"), ("mobile_number", "StringType")], n=0)
    + footer(f"{A}/contacts/data/_temporary/0/part-9.parquet", [("nom", "StringType")])
    + footer(f"{A}/receipts/data/part-0.parquet",
             [("id", "LongType"), ("ldm_process_date", "StringType")], max_date="20210105")
    + footer(f"{A}/daily exports/part-0.parquet", [("order id", "IntegerType"),
                                                   ("prenom", "StringType")])
    + footer(f"{A}/loose.parquet", [("id", "LongType"), ("nom", "StringType")])
    + footer(f"{B}/archive/vendors/data/part-0.parquet",
             [("nom", "StringType"), ("ldm_process_date", "DateType")], max_date="2022-12-31")
    + footer(f"{B}/stock/part-0.parquet", [("sku", "StringType"), ("nombre_unites", "IntegerType")])
)

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"
FOOTER_SCHEMA = ("file_path string, ordinal int, column_name string, data_type string, "
                 "nullable boolean, num_values bigint, null_count bigint, min_value string, "
                 "max_value string")


def lake(spark):
    return (spark.createDataFrame(LISTING, LISTING_SCHEMA),
            spark.createDataFrame(FOOTERS, FOOTER_SCHEMA))
