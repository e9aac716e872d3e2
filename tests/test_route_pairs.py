"""Tests that route pairs are built from stored hourly counts without buffering scanned rows in memory."""

from fleetflow.plans import history
from fleetflow.sources import layout
from fleetflow.sources.tables import StoredTable
from tests.support import deliver, collect_sorted_rows, make_trip


def test_stored_counts_are_shuffled_by_zone_hour_without_partial_aggregation(
    warehouse, tmp_path, monkeypatch, capsys
):
    plans = {}
    original_replace = StoredTable.replace_partitions

    def spy_replace_partitions(table, partitions, rows, marks=None):
        rows.explain()
        plans[table.spec] = capsys.readouterr().out
        original_replace(table, partitions, rows, marks)

    monkeypatch.setattr(StoredTable, "replace_partitions", spy_replace_partitions)
    source = tmp_path / "source"
    from_2, from_3, to_4, to_5 = (
        make_trip("2019-05-01 08:00", *zones) for zones in ("21", "31", "14", "15")
    )
    deliver(source, 5, from_2, from_3, to_4, to_4, to_5)
    history.build_history(warehouse, str(source))
    # Late-arriving trips increment the existing route counts for the hour.
    deliver(source, 6, from_2, from_2, from_2, to_5)
    history.resume_history(warehouse, str(source))

    for spec, excess in ((layout.PAIR_SURPLUS, 2), (layout.PAIR_DEFICIT, 1)):
        assert (
            collect_sorted_rows(warehouse.table(spec).read())
            == [(2019050108, 1, excess, 1)] * 2
        )
        scan_stage = plans[spec].rpartition("Exchange")[2]
        assert "FileScan" in scan_stage and "Aggregate" not in scan_stage
