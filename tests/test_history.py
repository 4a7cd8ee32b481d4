"""Incident histories against plain versions, on export logs made up for the tests."""

import calendar
import datetime as dt
import random
from collections import defaultdict

import pytest

from riskframe.operators import history
from riskframe.plans.merge import merge_exports, not_applied
from riskframe.sources.schemas import INCIDENT_EXPORTS
from riskframe.sources.tables import TableStore

STATUSES = ["Open", "Escalated", "Closed", "open ", None]


def log(seed, rows=400, late=False):
    """A random log with months without exports, null ids and one incident in a third of all rows."""
    pick = random.Random(seed)
    months = pick.sample(range(14), 9)
    moments = [dt.datetime(2024 + m // 12, m % 12 + 1, pick.randint(1, 28), 1, 30)
               for m in pick.choices(months, k=rows)]
    moments = moments if late else sorted(moments)
    ids = [None, *(f"INC-{i}" for i in range(60))]
    return [(seq * 3 + 1, at, "hot" if seq % 3 == 0 else pick.choice(ids),
             pick.choice([None, "2024-02-29", "2024-05-01", "2024-11-30", "2023-12-31"]),
             pick.choice(["Risk", "HR", None]), pick.choice(["High", "Low", "Critical", None]),
             pick.choice(STATUSES), pick.choice([None, "2024-06-01", "TBD"]),
             pick.choice([None, float("nan"), 10.25, 3.5, -1.0])) for seq, at in enumerate(moments)]


def by_incident(rows):
    found = defaultdict(list)
    for row in sorted(rows):
        if row[2] is not None:
            found[row[2]].append(row)
    return found


def close(year, month):
    return dt.datetime(year + month // 12, month % 12 + 1, 1)


def standing(rows, moment):
    """The last version of each incident that was exported before a moment."""
    return [before[-1] for versions in by_incident(rows).values()
            if (before := [v for v in versions if v[1] < moment])]


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize(("seed", "late"), [(1, False), (2, False), (3, True)])
def test_histories_equal_plain_versions(spark, seed, late):
    rows = log(seed, late=late)
    exports = spark.createDataFrame(rows, INCIDENT_EXPORTS)

    changes = defaultdict(list)
    for incident, versions in by_incident(rows).items():
        stays = [v for i, v in enumerate(versions) if i == 0 or v[6] != versions[i - 1][6]]
        for a, b in zip(stays, stays[1:], strict=False):
            changes[a[6], b[6]].append((incident, (b[1] - a[1]).total_seconds() / 86400))
    expected = [(*k, len(v), len({i for i, _ in v}), sum(d for _, d in v) / len(v), max(d for _, d in v))
                for k, v in changes.items()]
    for block in (7, 100, 10**6):
        assert rounded(history.status_transitions(exports, block).collect()) == rounded(expected)

    known = [r[1] for r in rows if r[2] is not None]
    at, backlog = (min(known).year, min(known).month), []
    while at <= (max(known).year, max(known).month):
        groups = defaultdict(list)
        for v in standing(rows, close(*at)):
            if v[6] in ("Open", "Escalated", "In Progress"):
                groups[v[4]].append(v)
        last = dt.date(*at, calendar.monthrange(*at)[1])
        for department, found in groups.items():
            ages = [(last - dt.date.fromisoformat(v[3])).days for v in found if v[3]]
            backlog.append((f"{at[0]}-{at[1]:02}", department, len(found),
                            sum(v[6] == "Escalated" for v in found), sum(ages) / len(ages) if ages else None))
        at = (at[0] + at[1] // 12, at[1] % 12 + 1)
    assert rounded(history.month_end_backlog(exports).collect()) == rounded(backlog)

    restated = []
    for month in ("2023-12", "2024-02", "2024-05", "2024-11"):
        sides = [[v for v in standing(rows, moment) if (v[3] or "")[:7] == month]
                 for moment in (close(*map(int, month.split("-"))), dt.datetime.max)]
        costs = [[v[8] for v in side if v[8] is not None and v[8] == v[8]] for side in sides]
        if any(sides):
            restated.append((month, *map(len, sides), *(sum(v[5] in ("High", "Critical") for v in s) for s in sides),
                             *(sum(c) if c else None for c in costs)))
    assert rounded(history.restated_months(exports).collect()) == rounded(restated)


def test_a_moved_created_date_counts_once_a_side(spark):
    moved = [(1, dt.datetime(2024, 1, 20), "I", "2024-01-10", "HR", "High", "Open", None, 5.0),
             (2, dt.datetime(2024, 2, 20), "I", "2024-02-10", "HR", "Low", "Open", None, 7.0)]
    out = history.restated_months(spark.createDataFrame(moved, INCIDENT_EXPORTS)).collect()
    assert sorted(map(tuple, out)) == [("2024-01", 1, 0, 1, 0, 5.0, None), ("2024-02", 1, 1, 0, 0, 7.0, 7.0)]


def test_open_open_escalated_open(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, at + dt.timedelta(days=i * i), "I", None, None, None, s, None, None)
            for i, s in enumerate(["Open", "Open", "Escalated", "Open"])]
    out = history.status_transitions(spark.createDataFrame(rows, INCIDENT_EXPORTS)).collect()
    assert sorted(map(tuple, out)) == [("Escalated", "Open", 1, 1, 5.0, 5.0), ("Open", "Escalated", 1, 1, 4.0, 4.0)]


def test_pieces_in_any_order_and_twice_give_one_table(spark, tmp_path):
    rows = log(5, rows=200)
    exports = spark.createDataFrame([(*r, "more") for r in rows],
                                    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INCIDENT_EXPORTS)
                                    + ", note string")
    whole = merge_exports(TableStore(spark, f"{tmp_path}/whole"), exports)
    store = TableStore(spark, f"{tmp_path}/pieces")
    for low, high in ((300, 700), (0, 350), (0, 350), (0, 0), (250, 999)):
        table = merge_exports(store, exports.where(f"export_seq BETWEEN {low} AND {high}"))
    assert sorted(table.collect()) == sorted(whole.collect())
    got = {r.incident_id: r for r in table.collect()}
    for incident, versions in by_incident(rows).items():
        last = versions[-1]
        assert (got[incident].last_export_seq, got[incident].exports, got[incident].status) == (
            last[0], len(versions), last[6])
        assert got[incident].first_exported_at == min(v[1] for v in versions)
        assert got[incident].resolved_date == (dt.date(2024, 6, 1) if last[7] == "2024-06-01" else None)
    aside = store.read("quarantine")
    assert sorted(r.export_seq for r in aside.collect()) == [r[0] for r in rows if r[2] is None]
    assert aside.columns == exports.columns


def test_whole_rows_move_only_for_repeated_or_merged_numbers(spark, tmp_path):
    def numbers(*values):
        return spark.createDataFrame([(n, None, "I", *[None] * 6) for n in values], INCIDENT_EXPORTS)

    def shuffled(df):
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()

    numbers(1, 2, 3).select("export_seq").write.parquet(f"{tmp_path}/applied")
    applied = spark.read.parquet(f"{tmp_path}/applied")
    for piece, earlier, left, moves in (
            (numbers(4, 5, None), None, [4, 5, None], False),
            (numbers(4, 5, None), applied, [4, 5, None], False),
            (numbers(4, 4, None, None), applied, [4, None], True),
            (numbers(2, 3, 4, None), applied, [4, None], True),
            (numbers(None), applied, [None], False), (numbers(), applied, [], None)):
        new = not_applied(piece, earlier)
        assert sorted((r.export_seq for r in new.collect()), key=repr) == left
        assert moves is None or shuffled(new) == moves
