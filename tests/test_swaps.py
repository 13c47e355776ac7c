"""Large dictionaries remap IDs in batches, keeping each batch's rows together and in order."""

from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.swaps import remap_values
from tests.comparison import assert_rows
from tests.helpers import make_df, limits, get_physical_plan

# Half of the rows share one book ID, and several have a null or unknown ID.
BOOKS = ["hot", "", "é", "hot", None, "9", "hot", "10", "hot", "unknown"]
ROWS = [(f"u{i // 3}", BOOKS[i % 10], i / 2 if i % 7 else None) for i in range(90)]
SCHEMA = "user_id string, item_id string, score double"


def test_encodes_and_decodes_ids_without_join(spark):
    known_rows = [row for row in ROWS if row[1] not in (None, "unknown")]
    with limits(spark, task_rows=8, broadcast_bytes=1):
        encoder = IdEncoder.of_cells(make_df(spark, SCHEMA, known_rows))
        encoded_df = encoder.store(make_df(spark, SCHEMA, ROWS))
        decoded_df = encoder.decode(encoded_df)
    assert {row.item_id for row in encoded_df.collect()} == {1, 2, 3, 4, 5}
    assert "Join" not in get_physical_plan(decoded_df)
    assert sorted(map(repr, map(tuple, decoded_df.collect()))) == sorted(
        map(repr, known_rows)
    )


def test_remap_values_preserves_batch_order_and_handles_empty_inputs(spark):
    df = make_df(spark, "at int, code bigint", [(i, i * 7 % 5 - 2) for i in range(20)])
    mapping_df = make_df(
        spark, "code bigint, text string", [(code, f"t{code}") for code in range(-2, 3)]
    )
    remapped_df = remap_values(df.coalesce(1), {"code": mapping_df}, 20)
    assert list(map(tuple, remapped_df.collect())) == [
        (i, f"t{i * 7 % 5 - 2}") for i in range(20)
    ]
    assert_rows(remap_values(df.limit(0), {"code": mapping_df}, 0), [])
    assert_rows(remap_values(df, {"code": mapping_df.limit(0)}, 20), [])
