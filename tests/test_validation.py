"""Tests that validation reports every rule violation and evaluates each rule once."""

from tallyline.operators.validation import not_blank, uuid, validate
from tests.builders import uid
from tests.support import index_by_key, plan_of


def test_each_regex_is_evaluated_once_for_all_validation_columns(spark):
    rows = [(0, uid(1), "lamp"), (1, "no id", "lamp"), (2, None, " ")]
    requests_df = spark.createDataFrame(rows, "seq long, user_id string, name string")
    validated_df = validate(requests_df, [uuid("user_id"), not_blank("name")])
    assert plan_of(validated_df).count("RLIKE") == 2
    assert index_by_key(validated_df, "seq", "is_valid", "bad_fields", "errors") == {
        0: (True, "", []),
        1: (False, "user_id", [("user_id", "must be a UUID")]),
        2: (
            False,
            "name,user_id",
            [("name", "must not be blank"), ("user_id", "must be a UUID")],
        ),
    }
