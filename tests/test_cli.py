from __future__ import annotations

from unittest import mock

import pytest

from tests import odd_tables
from tests.support import collect_rows, run_sql
from tillroll import cli
from tillroll.plans import baskets_sql, sales_sql
from tillroll.sources.tables import Tables


@pytest.fixture(autouse=True)
def shared_session(spark):
    with mock.patch.object(cli.session, "builder") as builder:
        builder.return_value.getOrCreate.return_value = spark
        yield


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(cli.get_named_queries())


def test_query_publishes_and_saves_result(spark, odd_dir, tmp_path):
    path_args = [
        "--data",
        odd_dir,
        "--output",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/saved",
    ]
    cli.main(["query", "top_products", *path_args])
    expected = run_sql(sales_sql.TOP_PRODUCTS, odd_dir)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/saved")) == expected
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/out/tables/top10products"))
        == expected
    )


@pytest.mark.parametrize(
    "store", [[], ["--database", "dashboards"]], ids=["folders", "catalog"]
)
def test_publish_writes_all_outputs_from_input_directories(
    spark, tmp_path, capsys, store
):
    rows = odd_tables.make_edge_case_rows()
    args = ["publish", "--output", f"{tmp_path}/out", *store]
    for option, table, extension in [
        ("receipts", "receipt_files", "csv"),
        ("workbooks", "receipt_workbooks", "xlsx"),
        ("catalogue-exports", "catalogue_files", "csv"),
    ]:
        (tmp_path / option).mkdir()
        for file_id, _, content in rows[table]:
            content = content.encode() if isinstance(content, str) else content or b""
            (tmp_path / option / f"{file_id}.{extension}").write_bytes(content)
        args += [f"--{option}", str(tmp_path / option)]
    cli.main(args)
    assert "Run id: " in capsys.readouterr().out
    assert len(list((tmp_path / "out" / "reports").iterdir())) == 5
    for table in cli.ALL_TABLES:
        name = (
            f"dashboards.{table.name}"
            if store
            else f"parquet.`{tmp_path}/out/tables/{table.name}`"
        )
        assert not spark.table(name).isEmpty()


@pytest.mark.parametrize(
    "name", ["receipt_baskets", "product_association_rules", "shop_association_rules"]
)
def test_basket_queries_on_bucketed_receipts_match_reference_sql(
    spark, odd_dir, tmp_path, name
):
    bucketed_dir = f"{tmp_path}/bucketed"
    save_dir = f"{tmp_path}/saved"
    cli.main(["bucket", "--data", odd_dir, "--output", bucketed_dir, "--buckets", "3"])
    with mock.patch.object(Tables, "lines", None):
        cli.main(
            [
                "query",
                name,
                "--data",
                odd_dir,
                "--bucketed",
                bucketed_dir,
                "--save",
                save_dir,
            ]
        )
    assert collect_rows(spark.read.parquet(save_dir)) == run_sql(
        getattr(baskets_sql, name.upper()), odd_dir
    )
