"""Reading tables that may not be there yet."""

from __future__ import annotations

from mercato.sources.tables import read_or_empty


def test_a_missing_table_takes_no_join(spark, tmp_path, capsys):
    seen = read_or_empty(spark, str(tmp_path / "missing"), "id bigint, name string")
    assert seen.columns == ["id", "name"] and seen.count() == 0
    new = spark.range(5).join(seen, "id", "left_anti")
    new.explain()
    assert "Join" not in capsys.readouterr().out
    assert new.count() == 5
