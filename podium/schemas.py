"""Fixed schemas of the stored tables and of the raw sheet-row table."""

from pyspark.sql import types as T

# Stored results table: one row per runner per race.
RESULTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("runner_contact_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("time_s", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DecimalType(5, 2)),
    T.StructField("cat", T.StringType()),
    T.StructField("lic_no", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("race_year", T.IntegerType()),
    T.StructField("distance_cat", T.StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS_SCHEMA.fields]

# Unique key of the stored results table (nulls compare equal).
RESULT_KEY = ["name", "race", "time_s"]

# Decoded spreadsheets: one row per spreadsheet row, cells kept as text.
SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("book", T.StringType(), False),
    T.StructField("sheet", T.StringType(), False),
    T.StructField("row_idx", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(T.StringType()), False),
])

# Member text columns in stored order (after header cleaning), then typed ones.
MEMBER_TEXT_COLUMNS = [
    "title", "firstname", "secondname", "surname", "telephone_home", "cellphone",
    "fax", "email", "identification_code", "occupation", "telephone_work",
    "emergency1", "emergencytel1", "emergency2", "emergencytel2", "initials",
    "nationality", "medical_aid_number", "medical_aid_name", "timingchip",
    "identificationtype", "language", "number", "year",
    "residential_address1", "residential_address2", "residential_address3",
    "residential_province_id", "residential_city", "residential_suburb",
    "residential_postal_code", "postal_address1", "postal_address2",
    "postal_address3", "postal_province_id", "postal_city", "postal_suburb",
    "postal_postal_code", "member_club_status", "club_name",
]
MEMBER_COLUMNS = MEMBER_TEXT_COLUMNS + ["id", "birthdate", "created", "medical_aid",
                                        "disclaimer"]

# Unique key of the member table (nulls compare equal).
MEMBER_KEY = ["firstname", "secondname", "surname", "identification_code"]
