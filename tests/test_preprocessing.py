import logging

import pytest

from holdfast.operators import vocabulary
from holdfast.operators.cleaning import clean
from holdfast.operators.encoding import Preprocessing
from holdfast.operators.features import engineer_features
from holdfast.operators.profiling import (
    select_required_columns,
    schema_changes,
    validate,
)
from holdfast.operators.vocabulary import JoinedVocabulary
from holdfast.plans.customers import validate_subscribers
from holdfast.schema import DERIVED_FEATURES, FEATURES, SUBSCRIBER_SCHEMA
from holdfast.sources.tables import read_subscribers, stream_files
from tests.builders import collect_by_key, make_customer, make_df, write_parquet
from tests.sql_comparison import assert_same_rows


def test_cleaning_accepts_numeric_and_string_types_and_skips_missing_columns(spark):
    numeric_df = make_df(
        spark, [(1, 12.5), (None, None)], "churn int, total_charges double"
    )
    assert clean(numeric_df).collect() == numeric_df.collect()
    schema = "tenure string, monthly_charges string, total_charges string"
    string_df = make_df(spark, [("7", "20.5", " "), ("seven", "n/a", "3")], schema)
    assert list(map(tuple, clean(string_df).collect())) == [
        (7, 20.5, 20.5),
        (None, None, 3.0),
    ]


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = clean(read_subscribers(spark, odd_dir))
    assert clean(cleaned_df).collect() == cleaned_df.collect()


def test_derived_features_match_hand_computed_values(spark):
    records = [
        make_customer(
            "new",
            tenure=0,
            monthly_charges=19.0,
            total_charges=" ",
            internet_service=None,
            senior_citizen=1,
        ),
        make_customer("typical"),
        make_customer(
            "loyal",
            tenure=79,
            monthly_charges=100.0,
            total_charges="3999",
            contract="Two year",
            partner="Yes",
        ),
    ]
    actual = collect_by_key(engineer_features(clean(make_df(spark, records))))
    assert [actual["new"][name] for name in DERIVED_FEATURES] == [
        "0-12",
        1,
        0.95,
        19.0,
        1.0,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    expected_loyal = [
        "72+",
        0,
        0.025,
        3999 / 80,
        100 / (3999 / 80),
        1,
        2,
        0,
        0,
        2,
        0,
        1,
        0,
    ]
    assert [actual["loyal"][name] for name in DERIVED_FEATURES] == expected_loyal
    assert actual["typical"].high_monthly_charge == 0


def test_validation_reports_failures_without_raising(spark):
    raw_df = make_df(spark, [make_customer("a")]).withColumnRenamed("churn", "Left")
    checks = {
        row.check_name: (row.passed, row.detail)
        for row in validate(raw_df, expected_rows=2).collect()
    }
    assert checks == {
        "row_count": (False, "1"),
        "no_missing_columns": (False, "churn"),
        "no_extra_columns": (False, "Left"),
        "has_label": (False, "churn"),
        "has_id": (True, "customer_id"),
    }


def test_sample_data_passes_all_validation_checks(spark, small_dir):
    assert [
        row.passed
        for row in validate_subscribers(spark, small_dir, expected_rows=500).collect()
    ] == [True] * 5


def test_select_required_columns_warns_on_extra_and_raises_on_missing(spark, caplog):
    raw_df = make_df(spark, [make_customer("a")])
    with caplog.at_level(logging.WARNING):
        assert (
            select_required_columns(raw_df.selectExpr("*", "1 AS agent_note")).columns
            == raw_df.columns
        )
    assert "agent_note" in caplog.text
    with pytest.raises(ValueError, match="tenure"):
        select_required_columns(raw_df.drop("tenure"))


def test_schema_changes(spark):
    before_df = make_df(spark, [], "a int, b string, c int")
    after_df = make_df(spark, [], "a int, b double, d int")
    changes = {
        row.column_name: row.change
        for row in schema_changes(before_df, after_df).collect()
    }
    assert changes == {"a": "kept", "b": "retyped", "c": "removed", "d": "added"}


def test_encoding_handles_unseen_categories_and_constant_or_all_null_features(spark):
    overrides = {"senior_citizen": None, "monthly_charges": 0.1}
    train_records = [
        make_customer(str(i), gender=gender, **overrides)
        for i, gender in enumerate("baa")
    ]
    preprocessor = Preprocessing.fit(make_df(spark, train_records).repartition(3))
    encoded_df = preprocessor.encode(
        make_df(
            spark,
            [make_customer("new", gender="c", senior_citizen=1, monthly_charges=2.1)],
        )
    )
    assert encoded_df.columns == ["customer_id", "churn", *FEATURES]
    row = encoded_df.first()
    assert (row.gender, row.partner, row.senior_citizen, row.monthly_charges) == (
        2,
        0,
        None,
        pytest.approx(2.0),
    )
    with pytest.raises(ValueError, match="contract"):
        preprocessor.encode(make_df(spark, train_records).drop("contract"))


def test_standardisation_handles_extreme_values(spark):
    raw_df = make_df(
        spark,
        [
            make_customer(total, total_charges=total)
            for total in ("1e200", "10", "20", "-1e199")
        ],
    )
    encoded_pdf = Preprocessing.fit(raw_df).encode(raw_df).toPandas()
    for name in ("total_charges", "avg_monthly_charge"):
        assert (
            encoded_pdf[name].mean(),
            encoded_pdf[name].var(ddof=0),
        ) == pytest.approx((0, 1))


@pytest.mark.parametrize("broadcast_bytes", [vocabulary.BROADCAST_BYTES, 0])
def test_high_cardinality_encoding_is_lazy_and_supports_streaming(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", broadcast_bytes)
    records = [
        make_customer(
            f"c{n}", gender=f"note {n}" if n % 3 else "Male", partner=f"{n % 90}"
        )
        for n in range(2_400)
    ]
    write_parquet(
        tmp_path / "inbox" / "notes.parquet",
        [*records, make_customer("new", gender="unseen")],
        SUBSCRIBER_SCHEMA,
    )
    preprocessor = Preprocessing.fit(make_df(spark, records))
    batch_df = spark.read.parquet(str(tmp_path / "inbox"))

    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(str(tmp_path), "encoding")
    encoded_df = preprocessor.encode(batch_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    codes = {
        gender: code
        for code, gender in enumerate(sorted({record["gender"] for record in records}))
    }
    expected = {
        record["customer_id"]: codes[record["gender"]] for record in records
    } | {"new": len(codes)}
    assert dict(encoded_df.select("customer_id", "gender").collect()) == expected
    assert not tracker.getJobIdsForGroup(str(tmp_path))

    writer = preprocessor.encode(
        stream_files(spark, str(tmp_path / "inbox"), SUBSCRIBER_SCHEMA)
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).toArrow(), encoded_df.toArrow()
    )


def test_joined_vocabulary_matches_inline_codes_after_save_and_load(
    spark, tmp_path, monkeypatch
):
    records = [
        make_customer(f"c{n}", payment_method=None if n % 3 == 0 else f"note {n % 70}")
        for n in range(200)
    ]
    train_df = make_df(spark, records)
    test_df = make_df(
        spark, [*records, make_customer("new", payment_method="unseen", gender="x")]
    )
    expected = Preprocessing.fit(train_df).encode(test_df).toArrow()
    monkeypatch.setattr(vocabulary, "INLINE_CATEGORIES", 48)
    Preprocessing.fit(train_df).save(spark, str(tmp_path))
    loaded = Preprocessing.load(spark, str(tmp_path))
    assert isinstance(loaded.vocabulary, JoinedVocabulary)
    assert_same_rows(loaded.encode(test_df).toArrow(), expected)
