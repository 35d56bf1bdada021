import json

import pytest

from tests.extracts import add_six_orders
from tiffin.cli import main
from tiffin.warehouse import marts
from tiffin.warehouse.store import Warehouse


def test_warehouse_layers_run_as_separate_commands(
    spark, tmp_path, capsys, monkeypatch
):
    location = str(tmp_path / "warehouse")

    def run_cli(*args: str) -> str:
        main([*args, "--warehouse", location], spark)
        return capsys.readouterr().out

    # This export contains only one of the two users, so the other user's orders stay pending.
    user = {"_id": "u1", "name": "A", "login": "a", "update_ts": "2024-01-01 00:00:00"}
    (tmp_path / "users.jsonl").write_text(json.dumps(user))
    (tmp_path / "connections.json").write_text(
        '{"user_docs": {"path": "$EXPORTS/users.jsonl"}}'
    )
    monkeypatch.setenv("EXPORTS", str(tmp_path))

    with pytest.raises(LookupError, match="courier_feed"):
        run_cli("stage", "--system", "delivery")
    extract_dir = add_six_orders().write(tmp_path / "extract")
    run_cli(
        "stage",
        "--extracts",
        extract_dir,
        "--connections",
        str(tmp_path / "connections.json"),
    )
    reports = {
        line["table"]: line for line in map(json.loads, run_cli("load").splitlines())
    }
    assert reports["fct_product_sales"] == {
        "table": "fct_product_sales",
        "cursor": 6,
        "inserted": 4,
        "waiting": 2,
    }
    assert "|fct_product_sales|4|2|0|" in run_cli("audit").replace(" ", "")
    run_cli("report", "--strict")
    assert marts.get_payouts(Warehouse(spark, location)).count() == 6
    assert run_cli("compact").strip() == ""

    flat_rate = {"fee_share": 0, "bands": [{"below": None, "share": 0.5, "minimum": 0}]}
    (tmp_path / "tariff.json").write_text(json.dumps(flat_rate))
    run_cli("report", "--tariff", str(tmp_path / "tariff.json"))
    february_payouts = marts.get_payouts(Warehouse(spark, location)).filter(
        "month(period_start) = 2"
    )
    assert dict(february_payouts.select("payee_key", "reward_sum").collect()) == {
        "r2": 2000,
        "c1": 1047.5,
    }

    run_cli("export", "--to", str(tmp_path / "export"), "--month", "2024-02")
    assert spark.read.parquet(str(tmp_path / "export")).count() == 1
    run_cli("reset")
    assert marts.get_payouts(Warehouse(spark, location)).isEmpty()
    assert f"{location}/dds/dm_orders/" in run_cli("compact")
