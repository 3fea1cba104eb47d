from pyspark.sql.functions import col, lit

from roadpulse.operators.documents import delete_where, increment, push, set_field
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_updates_create_missing_fields_and_preserve_other_values(spark):
    schema = "id int, road struct<lanes int, name string, signs array<string>>"
    road = {"lanes": 2, "name": "Main St", "signs": ["stop"]}
    documents = make_df(
        spark, schema, [(1, road), (2, None), (3, None), (4, road), (None, None)]
    )
    condition = col("id") < 3
    documents = increment(documents, "road.lanes", lit(1), condition)
    documents = push(documents, "road.signs", lit(["stop"]), condition)
    documents = set_field(documents, "road.name", lit("New Rd"), col("id") == 2)
    assert collect_sorted_rows(delete_where(documents, col("id") == 4)) == [
        (None, None),
        (1, (3, "Main St", ["stop", "stop"])),
        (2, (1, "New Rd", ["stop"])),
        (3, None),
    ]
