"""End-to-end tests of the jobs through the CLI. All input data is synthetic."""

import pytest

from tests.support import read_csv_output
from tillsight.cli import main
from tillsight.plans.exploration import HEADERS
from tillsight.storage import list_folder, get_checkpoint_folder

SALES_CSV = """Order Date,Sales,Product,Category,Gender,Years
05/01/2024,10,pen,office,F,20
31/01/2024,5,ink,office,M,30
01/03/2024,20,pen,home,F,40
oops,7,NA,office,F,70
"""

DIRTY_CSV = b"""ID,Notes, Order-Date ,Total Price,Sex
1,,NA,"$1,000", m
2, caf\xe9 ,2024-01-05,$1002,female
2, caf ,2024-01-05,$1002,"female"
3,nan,01/02/2024,tbd,non-binary
4,x,01/02/2024,1004,,too many
900,,soon,1004,F
5,x,2024-03-01,$9000,
"""


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on file content and returns an output table reader."""

    def run_job(job: str, name: str, content: str | bytes, *options: str):
        (tmp_path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        main(
            [
                job,
                f"--input={tmp_path / name}",
                f"--output-dir={tmp_path / 'out'}",
                *options,
            ]
        )
        return lambda table: [
            list(row.values()) for row in read_csv_output(tmp_path / "out" / table)
        ]

    return run_job


def test_exploration_skips_missing_roles_and_overwrites_output(run, capsys, tmp_path):
    read = run("explore-sales", "sales.csv", SALES_CSV, "--role", "age=Years")
    assert read("monthly_sales") == [
        ["2024-01-31", "15.0"],
        ["2024-02-29", "0.0"],
        ["2024-03-31", "20.0"],
    ]
    assert read("top_products") == [["pen", "30.0", "1"], ["ink", "5.0", "2"]]
    assert read("monthly_category_pivot")[-1] == ["NaT", "", "7.0"]
    assert read("preview")[0] == ["05/01/2024", "10", "pen", "office", "F", "20"]
    assert [row[0] for row in read("age_density")] == [str(n) for n in range(200)]
    assert [row[0] for row in read("numeric_statistics")] == ["Sales", "Years"]
    assert read("skipped_analyses") == []
    assert "numeric_statistics" in capsys.readouterr().out
    assert read("date_formats")[0][:5] == ["Order Date", "d/M/yyyy", "false", "3", "1"]
    assert ["0", "Female", "1", "", "10.0"] in read("revenue_by_age_and_gender")

    def read_header(table: str) -> str:
        return (
            next((tmp_path / "out" / table).glob("*.csv")).read_text().splitlines()[0]
        )

    expected_headers = {table: read_header(table) for table in HEADERS}
    expected_headers["monthly_category_pivot"] = "order_month"
    read = run("explore-sales", "sales.csv", "Item,Total\nmug,3\n")
    assert read("top_products") == [["mug", "3.0", "1"]]
    assert ["monthly_sales", "no date column"] in read("skipped_analyses")
    assert all(read(table) == [] for table, _ in read("skipped_analyses"))
    assert {table: read_header(table) for table in HEADERS} == expected_headers


@pytest.mark.parametrize("job", ["explore-sales", "segment-customers"])
def test_job_fails_on_unparseable_date_column(run, job):
    with pytest.raises(ValueError, match="'Sale Date'.*--date-format"):
        run(job, "lines.csv", "Customer,Sale Date,Total,id,ID,id\n1,5th of May,2,,,\n")


def test_cleaning_detects_dates_when_enabled(run):
    content = "Paid Date,n\n12/1/10 8:26,1\nnever,2\n12/24/10,3\n"
    read = run("clean-table", "paid.csv", content, "--detect-dates")
    timestamps = [row[0][:16] for row in read("cleaned_table")]
    assert timestamps == ["2010-12-01 08:26", "2010-12-01 08:26", "2010-12-24 00:00"]
    assert read("date_formats")[0][:5] == ["paid_date", "M/d/yy", "false", "2", "1"]


def test_cleaning_rejects_duplicate_column_names(run):
    with pytest.raises(ValueError, match="collide"):
        run("clean-table", "twice.csv", "Age,age\n1,2\n")


def test_cleaning_a_file_leaves_two_staged_tables(spark, run):
    existing_entries = set(list_folder(spark, get_checkpoint_folder(spark)))
    run("clean-table", "dirty.csv", DIRTY_CSV)
    new_entries = (
        set(list_folder(spark, get_checkpoint_folder(spark))) - existing_entries
    )
    assert sum(name.startswith("stage") for name in new_entries) == 2


def test_segmentation_writes_segments_profile_and_elbow_curve(run):
    lines = [
        f"{n},12/{n}/2010 8:26,{1 if n < 4 else 50},2.5" for n in (1, 2, 3, 20, 21)
    ]
    content = "\n".join(["Customer ID,InvoiceDate,Quantity,Price", *lines])
    read = run("segment-customers", "lines.csv", content, "--clusters", "2")
    clusters = {row[0]: row[-1] for row in read("customer_segments")}
    assert clusters == {"1": "1", "2": "1", "3": "1", "20": "0", "21": "0"}
    assert read("cluster_profile") == [
        ["0", "2", "1.5", "1.0", "125.0", "125.0"],
        ["1", "3", "20.0", "1.0", "2.5", "2.5"],
    ]
    assert [row[0] for row in read("elbow_curve")] == list("12345")


def test_cleaning_preserves_row_order_and_writes_audit_trail(run):
    read = run("clean-table", "dirty.csv", DIRTY_CSV, "--exclude", "ID")
    assert read("cleaned_table") == [
        ["1", "caf", "2024-01-05 00:00:00.000000", "1000.0", "Male"],
        ["2", "caf", "2024-01-05 00:00:00.000000", "1002.0", "Female"],
        ["3", "caf", "2024-01-02 00:00:00.000000", "1003.0", "Non-Binary"],
        ["900", "caf", "2024-01-02 00:00:00.000000", "1004.0", "Female"],
        ["5", "x", "2024-03-01 00:00:00.000000", "1007.0", "Female"],
    ]
    assert read("cleaning_summary") == [
        ["row_count", "6", "5"],
        ["duplicate_count", "1", "0"],
        ["total_null_count", "5", "0"],
        ["columns", "5", "5"],
    ]
    assert read("quality_before")[2] == [" Order-Date ", "string", "1", "16.67", "4"]
    assert read("quality_after")[2] == ["order_date", "timestamp_ntz", "0", "0.0", "3"]
    assert ["total_price", "1", "Filled with median", "1003.0", ""] in read(
        "imputation_notes"
    )
    assert [row[:4] for row in read("outlier_notes")] == [
        ["total_price", "999.0", "1007.0", "1"]
    ]
    assert [row[2] for row in read("rejected_records")] == ["5"]


@pytest.mark.parametrize("kind", ["lines", "table"])
def test_classification_trains_on_text_and_csv_input(run, tmp_path, kind):
    reviews = [("2", "Lovely sturdy boxes"), ("1", "The awful flimsy boxes")] * 20
    (tmp_path / "nouns.csv").write_text("form,lemma\nbox,box\n")
    options = ["--limit", "30", "--lexicon", str(tmp_path / "nouns.csv")]
    if kind == "lines":
        content = "\n".join(f"__label__{label} {text}" for label, text in reviews)
        read = run("classify-sentiment", "reviews.txt", content, *options)
    else:
        content = "\n".join(["Label,The Text", *map(",".join, reviews)])
        options += ["--text-column", "The Text", "--label-column", "Label"]
        read = run("classify-sentiment", "reviews.csv", content, *options)
    assert [row[1] for row in read("class_distribution")] == ["15", "15"]
    assert {row[1] for row in read("top_words")} == {
        "lovely",
        "sturdy",
        "awful",
        "flimsy",
        "box",
    }
    assert [row[:2] for row in read("model_comparison")] == [
        ["Logistic Regression", "1.0"],
        ["Naive Bayes", "1.0"],
    ]
    assert [row[2] for row in read("naive_bayes_confusion")] == ["3", "0", "0", "3"]
    assert read("error_examples") == []


def test_table_classification_requires_text_and_label_columns(run):
    with pytest.raises(ValueError, match=r"it has \['a', 'b'\]"):
        run("classify-sentiment", "posts.csv", "a,b\n1,2\n", "--text-column", "a")


def test_jobs_accept_parquet_folders_and_catalog_tables(spark, tmp_path):
    df = spark.range(6).selectExpr("id % 3 AS `A b`")
    df.write.parquet(str(tmp_path / "stored"))
    df.createOrReplaceTempView("listed")
    for source in (str(tmp_path / "stored"), "table:listed"):
        main(["clean-table", "--input", source, "--output-dir", str(tmp_path / "out")])
        cleaned = read_csv_output(tmp_path / "out" / "cleaned_table")
        assert cleaned == [{"a_b": "0.0"}, {"a_b": "1.0"}, {"a_b": "2.0"}]
