"""Row builders for hand-made raw rows; every value is made up for the tests."""

import datetime as dt


def incident(incident_id="INC-1", created="2024-01-15", deadline="2024-01-22", resolved=None,
             itype="Policy Violation", severity="High", status="Open", department="Risk",
             region="North", owner="emp-1", escalated=False, repeat=False, cost=1000.0,
             description="made-up incident for a test"):
    return (incident_id, created, deadline, resolved, itype, severity, status, department,
            region, owner, escalated, repeat, cost, description)


def check(check_id="CHK-1", date="2024-01-10", department="Risk", area="AML", result="Pass",
          score=80.0, auditor="aud-1", findings=0, repeat=False):
    return (check_id, date, department, area, result, score, auditor, findings, repeat)


def run(run_id="RUN-1", date="2024-01-10", name="incidents_etl", status="Success",
        records=100, duration=5.0, error=None):
    return (run_id, date, name, status, records, duration, error)


# The three-incident case: on time, still open, late.
THREE = [
    incident("INC-1", "2024-01-15", "2024-01-22", "2024-01-20", severity="High",
             status="Resolved", department="Risk", cost=5000.0),
    incident("INC-2", "2024-02-10", "2024-02-17", None, severity="Critical", status="Open",
             department="Legal", escalated=True, cost=15000.0),
    incident("INC-3", "2024-03-05", "2024-03-12", "2024-03-20", severity="Medium",
             status="Closed", department="Operations", repeat=True, cost=2500.0),
]
AS_OF = dt.datetime(2024, 4, 1)
