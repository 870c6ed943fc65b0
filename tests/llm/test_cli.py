from itertools import count

import pytest

from staywatch.llm.cli import main
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.texts import make_random_text

# The password is a dummy test value.
TEXTS = [
    (1, make_random_text(1, 60)),
    (2, make_random_text(1, 60)),
    (3, "password = made-up-value"),
    (4, "so what is two and two"),
]


@pytest.fixture
def new_path(tmp_path):
    return (str(tmp_path / f"table{i}") for i in count()).__next__


@pytest.fixture
def table(spark, new_path):
    def write_table(rows, schema="doc_id bigint, text string"):
        create_local_df(spark, rows, schema).write.parquet(path := new_path())
        return path

    return write_table


@pytest.fixture
def run(spark, new_path):
    def run_command(*args, options=()):
        assert main([*args, output_path := new_path(), *options]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_cleaning_commands(run, table, new_path):
    docs = table(TEXTS)
    benchmark = table([("sum", "What is two and two?")], "item_id string, text string")
    assert_same_rows(run("drop-near-duplicates", docs), [TEXTS[0], *TEXTS[2:]])
    assert_same_rows(
        run("cut-repeats", docs).select("doc_id", "text"),
        [TEXTS[0], (2, ""), *TEXTS[2:]],
    )
    assert_same_rows(run("decontaminate", docs, benchmark), TEXTS[:3])
    redacted = run("scan-secrets", docs, new_path(), options=["--redact"])
    assert_same_rows(redacted, [*TEXTS[:2], (3, "password = [REDACTED]"), TEXTS[3]])


@pytest.mark.parametrize(
    "name", ["score-quality", "score-toxicity", "identify-language"]
)
def test_classifiers_train_on_specified_label_column(run, table, name):
    is_language = name == "identify-language"
    classes, label_type = (["xx", "yy"], "string") if is_language else ([0, 1], "int")
    texts = ["abba cab " * 20, "zyx wuz."]
    rows = [(i, texts[i % 2], classes[i % 2]) for i in range(200)]
    docs = table(rows, f"doc_id bigint, text string, mark {label_type}")
    is_correct = "lang_pred = mark" if is_language else "round(score) = mark"
    assert (
        run(name, docs, docs, options=["--label", "mark"]).filter(is_correct).count()
        == 200
    )


def test_encode_decode_round_trip(run, table, new_path, tokenizer_folder):
    tokenizer_path = str(tokenizer_folder / "byte_bpe_50k.json")
    assert (
        main(["encode", table(TEXTS), tokenizer_path, tokens_path := new_path()]) == 0
    )
    assert_same_rows(
        run("decode", tokens_path, tokenizer_path).select("doc_id", "decoded"), TEXTS
    )


def test_read_archives_filters_pages_by_url(run, table, new_path):
    rows = [
        (1, "https://a.example/", "<p>one</p>"),
        (2, "https://b.example/", "<p>two</p>"),
    ]
    assert (
        main(
            [
                "write-archives",
                table(rows, "page_id bigint, url string, html string"),
                folder := new_path(),
            ]
        )
        == 0
    )
    records = run("read-archives", f"{folder}/packages", options=["--urls", r"//b\."])
    assert_same_rows(
        records.selectExpr("page_id", "string(payload)"), [(2, "<p>two</p>")]
    )


def test_search(run, table):
    vectors = table(
        [(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [0.0, 1.0])],
        "vec_id bigint, embedding array<double>",
    )
    neighbours = run("search", vectors, vectors, options=["-k", "1"])
    assert_same_rows(neighbours.select("query_id", "vec_id"), [(1, 2), (2, 3), (3, 2)])


def test_does_not_overwrite_existing_output(spark, table, capsys):
    docs = table(TEXTS)
    assert (
        main(["cut-repeats", docs, docs]) == 1
        and "exists already" in capsys.readouterr().err
    )
    assert_same_rows(spark.read.parquet(docs), TEXTS)
