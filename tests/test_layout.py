import pytest
from pyspark.sql.functions import lit

from staywatch.errors import LayoutError
from staywatch.layout import SUBSCRIBER, RecordLayout
from tests.builders import CANDIDATE_SCHEMA, table


def test_column_roles_are_inferred_from_dtypes(spark):
    layout = RecordLayout.of_columns(table(spark, [], CANDIDATE_SCHEMA).dtypes)
    assert layout == SUBSCRIBER
    assert layout.text_features == [
        "market",
        "tariff",
        "contract",
        "internet",
        "payment",
        "paperless",
    ]
    assert layout.required_features == ["support_calls", "tenure", "monthly_charges"]


def test_check_reports_every_schema_mismatch(spark):
    SUBSCRIBER.check(table(spark, [], CANDIDATE_SCHEMA))
    invalid_df = table(spark, []).drop("market").withColumn("tenure", lit("12"))
    with pytest.raises(
        LayoutError, match="market is absent.*tenure is string, expected int"
    ):
        SUBSCRIBER.check(invalid_df)


def test_check_accepts_int_for_double_but_rejects_double_for_int(spark):
    SUBSCRIBER.check(table(spark, []).withColumn("monthly_charges", lit(50)))
    with pytest.raises(LayoutError, match="tenure is double"):
        SUBSCRIBER.check(table(spark, []).withColumn("tenure", lit(1.5)))


@pytest.mark.parametrize(
    "extra",
    [
        ("a.b", "int"),
        ("since", "date"),
        ("MARKET", "string"),
        ("row_id", "bigint"),
        ("Margin", "double"),
    ],
)
def test_rejects_invalid_column_names_and_types(extra):
    with pytest.raises(LayoutError):
        RecordLayout((*SUBSCRIBER.fields, extra))


def test_rejects_missing_label_column():
    with pytest.raises(LayoutError, match="no column named left"):
        RecordLayout(SUBSCRIBER.fields, label="left")
