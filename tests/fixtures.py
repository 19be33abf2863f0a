"""A hand-made clinic: five patients, ten encounters, four claims and a few links.

All names, ids and amounts are made up for the tests.  The rows exercise the
cases where the source and star reports differ: a return later on the
discharge day, a return on day 30 after the discharge hour, a stay still
open, a stay discharged near the end of the calendar, a shared diagnosis
code, a claim in a later month, a claim with no allowed amount and an
encounter that cannot load.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.schemas import SOURCE_SCHEMAS

AS_OF = dt.date(2025, 2, 28)


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def clinic(spark: SparkSession) -> dict[str, DataFrame]:
    rows = {
        "specialties": [(1, "Cardiology", "CAR"), (2, "Neurology", "NEU")],
        "departments": [(1, "Ward A", 1, 10)],
        "diagnoses": [(1, "I10", "Hypertension"), (2, "E11", "Diabetes"), (3, "I10", "Hypertension, other")],
        "procedures": [(1, "93000", "ECG"), (2, "99213", "Office visit")],
        "patients": [
            (1, "Ann", "One", d("2007-02-28"), "F", "MRN1"),
            (2, "Bob", "Two", d("2007-03-01"), "M", "MRN2"),
            (3, "Cid", "Three", d("1960-02-29"), "M", "MRN3"),
            (4, "Dee", "Four", d("1950-06-15"), "F", "MRN4"),
            (5, "Eve", "Five", d("1990-02-28"), "F", "MRN5"),
        ],
        "providers": [(1, "Pat", "Heart", "MD", 1, 1), (2, "Sam", "Brain", "MD", 2, 1)],
        "encounters": [
            (1, 1, 1, "Inpatient", ts("2024-01-01 08:00"), ts("2024-01-05 10:00"), 1),
            (2, 1, 2, "ER", ts("2024-01-05 20:00"), ts("2024-01-05 23:00"), 1),
            (3, 2, 1, "Inpatient", ts("2024-01-08 09:00"), ts("2024-01-10 09:00"), 1),
            (4, 2, 1, "Outpatient", ts("2024-02-09 15:00"), ts("2024-02-09 16:00"), 1),
            (5, 3, 2, "Inpatient", ts("2024-01-15 12:00"), None, 1),
            (6, 4, 2, "Inpatient", ts("2024-01-20 07:00"), ts("2024-01-22 07:00"), 1),
            (7, 4, 2, "ER", ts("2024-01-25 01:00"), ts("2024-01-24 23:00"), 1),
            (8, 4, 2, "ER", ts("2024-01-30 22:00"), ts("2024-01-31 02:00"), 1),
            (9, 5, 1, "Inpatient", ts("2024-03-01 06:00"), ts("2024-03-04 06:00"), 1),
            (10, 5, 1, "Outpatient", ts("2024-01-03 09:00"), ts("2024-01-03 10:00"), None),
        ],
        "encounter_diagnoses": [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 2, 3), (4, 3, 1, 1), (5, 6, 3, 1)],
        "encounter_procedures": [(1, 1, 1, d("2024-01-02")), (2, 1, 2, None), (3, 3, 1, d("2024-01-09")), (4, 6, 1, d("2024-01-21"))],
        "billing": [
            (1, 1, Decimal("1000.00"), Decimal("800.00"), d("2024-01-20"), "Paid"),
            (2, 1, Decimal("500.00"), Decimal("250.50"), d("2024-02-02"), "Denied"),
            (3, 6, Decimal("300.00"), None, d("2024-03-10"), "Pending"),
            (4, 10, Decimal("100.00"), Decimal("90.00"), d("2024-01-04"), "Paid"),
        ],
    }
    return {t: spark.createDataFrame(rows[t], SOURCE_SCHEMAS[t]) for t in SOURCE_SCHEMAS}
