"""End-to-end recommender job tests. The rating files, including malformed lines, are synthetic."""

import gzip

import pytest
from shelfmate.jobs.recommend import Options, run_item_based, run_user_based
from tests.comparison import assert_rows

VALID_LINES = [
    '"User-ID;""ISBN"";""Book-Rating"""',
    '"7;""034545104X"";""5"""',
    '"7";"A";"0"',
    "08;A;n/a",
]
INVALID_LINES = ["9;B; 8 ", "", '"";"A";"5"', "9,B,8"]
TRAIN_ON_ALL = {"train_percent": 100, "evaluate": False}


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "good.csv.gz").write_bytes(
        gzip.compress("\r\n".join(VALID_LINES).encode())
    )
    (input_dir / "bad 1+1%.csv").write_text("\n".join(INVALID_LINES))
    return input_dir


def test_user_without_a_scored_book_gets_an_empty_list(spark, files, tmp_path):
    outputs = run_item_based(
        spark, str(files), str(tmp_path / "out"), Options(**TRAIN_ON_ALL)
    )
    assert outputs.error is None
    assert_rows(
        outputs.recommendations,
        [
            ("7", [(5.0, "A"), (1.0, "034545104X")]),
            ("08", [(3.0, "034545104X")]),
            ("9", []),
        ],
    )


def test_excludes_users_below_min_ratings(spark, files, tmp_path):
    options = Options(min_ratings=2, pairs="first", **TRAIN_ON_ALL)
    outputs = run_item_based(spark, str(files), str(tmp_path / "out"), options)
    assert_rows(outputs.recommendations, [("7", [(5.0, "A"), (1.0, "034545104X")])])


@pytest.mark.parametrize(
    "setting", [{"n": 0}, {"page_size": 0}, {"train_percent": 101}]
)
def test_rejects_invalid_options(setting):
    with pytest.raises(ValueError):
        Options(**setting)


def test_paginates_long_recommendation_lists(spark, tmp_path):
    lines = ["fan;0;5", *(f"critic;{book};7" for book in range(40))]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    options = Options(page_size=10, **TRAIN_ON_ALL)
    outputs = run_user_based(
        spark, str(tmp_path / "ratings.csv"), str(tmp_path / "out"), options
    )
    pages = outputs.recommendations.where("user_id = 'fan'").sort("page").collect()
    assert [(page.page, len(page.recommendations)) for page in pages] == [
        (n, 10) for n in range(4)
    ]
    books = [book for page in pages for _, book in page.recommendations]
    assert books == sorted(map(str, range(40)), reverse=True)

    item_outputs = run_item_based(
        spark, str(tmp_path / "ratings.csv"), str(tmp_path / "item"), options
    )
    assert_rows(
        item_outputs.entries.where("user_id = 'fan'").select("rank"), zip(range(1, 40))
    )


def test_random_split_distributes_duplicates_across_train_and_test(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("u;A;5\nu;B;7\n" * 200)
    options = Options(split="random")
    outputs = run_item_based(
        spark, str(tmp_path / "ratings.csv"), str(tmp_path / "out"), options
    )
    mae, n_matched = outputs.error.first()
    assert mae == 2 and 50 < n_matched < 110


class TestFilesReadInSplits:
    @pytest.fixture(autouse=True)
    def small_splits(self, spark):
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
        yield
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    def test_first_pair_follows_file_name_and_line_order(self, spark, tmp_path):
        padding = [f"other{n};Z;5" for n in range(200)]
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a.csv").write_text("\n".join([*padding, "u;A;2"]))
        (tmp_path / "in" / "b.csv").write_text(
            "\n".join([*padding, "u;B;4", *padding, "u;C;6"])
        )
        options = Options(pairs="first", **TRAIN_ON_ALL)
        outputs = run_item_based(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), options
        )
        recs = outputs.recommendations.where("user_id = 'u'")
        assert_rows(recs, [("u", [(4.0, "A"), (2.0, "B")])])
