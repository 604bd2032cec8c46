"""Small beneficiary tables built in the tests, worked out by hand.

The nine rows are made up for the tests; they are not real people.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cohortlens.schema import BENEFICIARY_SCHEMA, CONDITIONS

D = dt.date

# id, sex, race, state, dob, dod, part_a, hmo, inpatient, outpatient, primary, true flags
GOLDEN = [
    (1, "female", "white", "CA", D(1930, 1, 1), D(2010, 6, 1), 12, 0, 4000, 100, 500,
     {"heart_failure", "ischemic_heart", "diabetes", "rheumatoid_osteo_arthritis", "osteoporosis", "depression"}),
    (2, "female", "white", "CA", D(1940, 1, 10), None, 12, 0, 1000, 200, 0,
     {"diabetes", "rheumatoid_osteo_arthritis", "depression"}),
    (3, "female", "black", "NY", D(1925, 3, 15), D(2010, 3, 1), 3, 12, 3000, 50, 2000,
     {"heart_failure", "ischemic_heart", "diabetes", "osteoporosis", "depression"}),
    (4, "female", "hispanic", "NY", D(1950, 7, 1), None, 0, 0, 9000, 0, 70, set()),
    (5, "male", "white", "TX", D(1935, 5, 5), D(2010, 9, 9), 9, 0, 6000, 10, 9000,
     {"heart_failure", "stroke_ischemic_attack", "diabetes", "rheumatoid_osteo_arthritis", "osteoporosis", "depression"}),
    (6, "male", "black", "TX", D(1922, 2, 2), None, 12, 3, 4000, 400, 100, {"diabetes", "depression"}),
    (7, "male", "others", "WA", D(1920, 8, 8), D(2010, 12, 12), 12, 12, 2000, 30, 0, {"cancer"}),
    (8, "female", "white", "WA", D(1960, 4, 4), None, 12, 0, 0, 20, 800, {"depression"}),
    (9, "male", "hispanic", "FL", D(1938, 11, 11), None, 12, 3, 500, 60, 0, {"osteoporosis"}),
]


def golden_rows(changes: dict[int, dict] | None = None, keep=None) -> list[dict]:
    """The nine rows as dicts keyed by column, with optional per-id changes."""
    out = []
    for rid, sex, race, state, dob, dod, part_a, hmo, inp, outp, prim, flags in GOLDEN:
        if keep is not None and rid not in keep:
            continue
        row = {
            "bene_id": f"{rid:016X}",
            "sex": sex,
            "race": race,
            "state": state,
            "dob": dob,
            "dod": dod,
            "part_a_coverage_months": part_a,
            "hmo_coverage_months": hmo,
            "inpatient_reimbursement": Decimal(inp).quantize(Decimal("0.01")),
            "outpatient_beneficiary_responsibility": Decimal(outp).quantize(Decimal("0.01")),
            "primary_payer_reimbursement": Decimal(prim).quantize(Decimal("0.01")),
        }
        for c in CONDITIONS:
            row[c] = c in flags
        for key, value in ((changes or {}).get(rid) or {}).items():
            if isinstance(value, (int, float)) and key in (
                "inpatient_reimbursement",
                "outpatient_beneficiary_responsibility",
                "primary_payer_reimbursement",
            ):
                value = Decimal(str(value)).quantize(Decimal("0.01"))
            row[key] = value
        out.append(row)
    return out


def golden(spark, changes=None, keep=None):
    rows = golden_rows(changes, keep)
    names = [f.name for f in BENEFICIARY_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], BENEFICIARY_SCHEMA)
