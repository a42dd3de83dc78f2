from pyspark.sql import functions as F
from jobspark.operators.enrichment import years_expr
from jobspark.operators.groups import board_company_groups
from jobspark.session import scratch_path


def test_long_chains_of_boards_form_one_group(spark):
    # Board i shares its slug with one neighbour and its name with the other.
    rows = [(["lever", "ashby"][i % 2], f"slug-{i // 2}", f"Name {(i + 1) // 2}", None, None) for i in range(240)]
    rows.append(("lever", "apart", "Apart", None, None))
    boards = spark.createDataFrame(rows, "source_type string, company_slug string, company_name string, base_url string, category string")
    got = {(r["source_type"], r["company_slug"]): (r["group_id"], r["group_size"]) for r in board_company_groups(boards).collect()}
    assert got.pop(("lever", "apart")) == ("lever:apart", 1)
    assert set(got.values()) == {("ashby:slug-0", 240)}


def test_years_in_digits_of_any_script_never_fail(spark):
    texts = ["5 years of experience", "５ years of experience", "٥ years of experience", "99999999999 years of experience"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r[0] for r in rows.orderBy("i").select(years_expr(F.col("text"))["years_experience_min"]).collect()]
    assert got == [5, 5, 5, None]


def test_scratch_folders_are_never_shared(spark):
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
