import csv
import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lendlake.functions.text import MISSING_MARKERS
from lendlake.plans import build
from lendlake.schema import RAW_CATALOG, SchemaMismatch
from lendlake.sources.catalog_csv import read_catalog, write_catalog
from lendlake.sources.workspace import new_checkpoint_path
from tests.support import configured, make_df, rows_of

# Deliberately garbled synthetic cells, built from characters that have special meaning in CSV.
ALPHABET = "\",\\\n\r\t\0 #'aé📚\ufeff\u2028"
CELLS = st.none() | st.sampled_from(MISSING_MARKERS) | st.text(ALPHABET, max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[CELLS] * 5), min_size=60, max_size=80))
@example([('"', '""', '\\"', "\r\n", "long " * 100_000)])
def test_round_trip_preserves_cell_values(spark, listings):
    rows = [(position, *cells) for position, cells in enumerate(listings)]
    catalog_dir = new_checkpoint_path(spark, "catalog")
    write_catalog(make_df(spark, RAW_CATALOG, rows).repartition(3), catalog_dir)
    expected = [
        tuple(None if cell in MISSING_MARKERS else cell for cell in row) for row in rows
    ]
    assert rows_of(read_catalog(spark, catalog_dir)) == expected


def test_supplier_rows_are_numbered_in_file_order(spark, tmp_path):
    header = "code,title,author,price,category_name\r\n"
    (tmp_path / "b.csv").write_bytes(
        f'{header}3,"Third, ""and"" the longest of all",NA,1.5,Poems\r\n'.encode()
    )
    (tmp_path / "a.csv").write_bytes(
        f"{header}9,First,Ames,2,Maps\r\n1,Second,Bose,,\r\n".encode()
    )
    assert rows_of(read_catalog(spark, str(tmp_path))) == [
        (0, "Ames", "First", "Maps", None, None),
        (1, "Bose", "Second", None, None, None),
        (2, None, 'Third, "and" the longest of all', "Poems", None, None),
    ]


def test_jobs_accept_csv_catalog(spark, tmp_path):
    (tmp_path / "raw_catalog.csv").write_text(
        "title,author,category_name\nFirst,,Maps\nFirst,Ames,Poems\n"
    )
    assert rows_of(build.catalog_first_n(spark, str(tmp_path))) == [
        (1, 1, "Ames", "First", "Poems")
    ]
    assert build.read_catalog_csv(spark, str(tmp_path)).count() == 2


def test_missing_required_column_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("title,author\nFirst,Ames\n")
    with pytest.raises(SchemaMismatch, match="category_name"):
        read_catalog(spark, str(tmp_path))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_split_across_partitions_matches_stdlib_csv_reader(
    spark, tmp_path, ending
):
    rng = random.Random(0)

    def random_cell() -> str:
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\n\n", "\r\n", "é", "word "],
                k=rng.choice([0, 3, 9, 300]),
            )
        )
        return rng.choice(
            [
                '12" single',
                "plain",
                "",
                '"closed" early',
                *['"' + text.replace('"', '""') + '"'] * 4,
            ]
        )

    lines = [
        "title,author,category_name",
        *(
            ",".join(random_cell() for _ in range(3)) if n % 9 else ""
            for n in range(150)
        ),
    ]
    path = tmp_path / "catalog.csv"
    path.write_text(ending.join(lines), "utf-8-sig", newline="")
    with path.open(encoding="utf-8-sig", newline="") as file:
        records = [
            [text or None for text in record] for record in csv.reader(file) if record
        ][1:]

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 50
        catalog = rows_of(
            read_catalog(spark, str(path)),
            "src_pos",
            "title",
            "author",
            "category_name",
        )
    assert catalog == [(position, *record) for position, record in enumerate(records)]


@pytest.mark.parametrize(
    "rest",
    [
        "title,author,category_name\na,b\n",
        'title,author,category_name\na,b,"c\n',
        "a,b,c",
    ],
)
def test_read_fails_on_missing_field_unclosed_quote_or_header_mismatch(
    spark, tmp_path, rest
):
    (tmp_path / "a.csv").write_text(
        "title,author,category_name\n" + "First,Ames,Poems\n" * 9
    )
    (tmp_path / "b.csv").write_text(rest)
    with pytest.raises(PySparkException, match="b.csv has a malformed record"):
        read_catalog(spark, str(tmp_path)).count()
